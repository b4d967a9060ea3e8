"""Replays of a change log: transactions with their sizes, and the tables it leads to.

A log can't be replayed row by row on a cluster.  Both operators here find, for
each entry, the latest marker before it (:func:`analytics.latest_before`), which
turns the replay into aggregates over the entries of a transaction or of a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.operators import changes as C
from rillflow.operators.analytics import latest_before
from rillflow.operators.common import materialize

TABLE = ["schema_name", "table_name"]
ROW = [*TABLE, "row_id"]
PAIRS_TYPE = "array<struct<name:string,value:string>>"


def transaction_summary(entries: DataFrame) -> DataFrame:
    """One row per transaction begin marker: what the transaction changed and how long it took.

    A transaction lasts to its end marker (``closed``) or, without one, to the
    next begin marker.  Changes outside any transaction count nowhere.
    """
    kind, code = F.col("entry_type"), C.change_code(F.col("event_type"))
    changes = (kind == "ROWDATA") & code.isin(*C.DML_CODES)
    markers = kind.isin("TRANSACTIONBEGIN", "TRANSACTIONEND")
    slim = C.distinct_slim(entries.where(markers | changes), "entry_type", "thread_id", "transaction_id",
                           "execute_time", "event_length", *TABLE, F.size("rows").alias("n_rows"))
    begins, ends, change = kind == "TRANSACTIONBEGIN", kind == "TRANSACTIONEND", kind == "ROWDATA"
    marker = F.when(~change, F.struct(*C.POSITION, begins.alias("begins")))
    placed = latest_before(slim, [], C.POSITION, marker, "_last")
    start = F.when(begins, F.struct(*C.POSITION)).when(
        F.col("_last.begins"), F.struct("_last.log_file", "_last.log_offset"))
    return (placed.withColumn("_start", start).where(F.col("_start").isNotNull())
            .groupBy("_start").agg(
                F.max(F.when(begins, F.col("thread_id"))).alias("thread_id"),
                F.max(F.when(ends, F.col("transaction_id"))).alias("transaction_id"),
                F.max(ends).alias("closed"),
                F.count_if(change).alias("entries"),
                F.coalesce(F.sum(F.when(change, F.col("n_rows"))), F.lit(0)).cast("bigint").alias("changed_rows"),
                F.coalesce(F.sum(F.when(change, F.col("event_length"))), F.lit(0)).alias("total_bytes"),
                F.count_distinct(F.when(change, F.struct(*TABLE))).alias("tables"),
                (F.max("execute_time") - F.max(F.when(begins, F.col("execute_time")))).alias("duration_ms"))
            .select("_start.*", "thread_id", "transaction_id", "closed", "entries", "changed_rows", "total_bytes",
                    "tables", "duration_ms"))


def _pairs(columns: Column) -> Column:
    """Name and value of each column, by name."""
    return F.array_sort(F.transform(columns, lambda c: F.struct(c["name"].alias("name"), c["value"].alias("value"))))


def _since_emptied(records: DataFrame) -> DataFrame:
    """Row changes after the last truncation or removal of their table."""
    emptied = (records.where(F.col("event_type").isin("T", "E")).groupBy(*TABLE)
               .agg(F.max(F.struct(*C.RECORD_KEY)).alias("_emptied"))
               .select(*[F.col(c).alias("_" + c) for c in TABLE], "_emptied"))
    same = F.lit(True)
    for c in TABLE:
        same = same & F.col(c).eqNullSafe(F.col("_" + c))
    return (records.where(F.col("event_type").isin(*C.DML_CODES)).join(emptied, same, "left")
            .where(F.col("_emptied").isNull() | (F.struct(*C.RECORD_KEY) > F.col("_emptied"))))


def _row_events(records: DataFrame) -> DataFrame:
    """What each record does to the row under one key.

    ``I`` starts a row anew, ``U`` changes it, ``D`` ends it.  An update of the
    key is two events: the row leaves its old key (``OUT``) and starts under the
    new one (``IN``), with the old key in ``moved_from``.
    """
    r = records.select(*TABLE, F.struct(*C.RECORD_KEY).alias("pos"), "event_type", _pairs(F.col("keys")).alias("_key"),
                       _pairs(F.col("old_keys")).alias("_old"), _pairs(F.col("columns")).alias("columns"))
    moves = (F.col("event_type") == "U") & (F.size("_old") > 0) & (F.col("_old") != F.col("_key"))
    none = F.lit(None).cast(PAIRS_TYPE)

    def event(kind: Column, key: str, columns: Column) -> Column:
        return F.struct(kind.alias("kind"), F.col(key).alias("row_id"), columns.alias("columns"))

    arrives = F.when(moves, F.lit("IN")).otherwise(F.col("event_type"))
    here = event(arrives, "_key", F.when(F.col("event_type") != "D", F.col("columns")))
    both = F.when(moves, F.array(here, event(F.lit("OUT"), "_old", none))).otherwise(F.array(here))
    return r.select(*TABLE, "pos", F.explode(both).alias("_e")).select(*TABLE, "pos", "_e.*")


def _last_lives(moves: DataFrame) -> DataFrame:
    """For each life that moved on to another key, the last life of its row.

    ``moves`` links ``life`` to ``next``.  Each pass doubles the distance a link
    spans, so passes grow with the logarithm of the longest chain of moves.
    """
    links = materialize(moves)
    while True:
        ahead = links.select(F.col("life").alias("_life"), F.col("next").alias("_next"))
        joined = links.join(ahead, F.col("next") == F.col("_life"), "left")
        links = materialize(joined.select("life", F.coalesce("_next", "next").alias("next"),
                                          F.col("_next").isNotNull().alias("_longer")))
        if links.where("_longer").isEmpty():
            return links.select("life", "next")
        links = links.drop("_longer")


def apply_changes(records: DataFrame) -> DataFrame:
    """The rows that replaying change records from empty tables leaves.

    A key's history falls into lives: each begins with an insert, a delete or a
    move to or from the key, and later updates belong to it.  A row that changes
    its key goes on in another life.  So the state of a row is the newest value of
    each column over all lives that led to it.  If a record names a column twice,
    the larger value stays.
    """
    starts = F.col("kind") != "U"
    events = latest_before(_row_events(_since_emptied(records)), ROW, ["pos"], F.when(starts, F.col("pos")), "_before")
    events = materialize(events)

    def life(start: Column) -> Column:
        return F.struct(*ROW, start.alias("start"))

    own = F.when(starts, F.col("pos")).otherwise(F.col("_before"))
    left = events.where("kind = 'OUT'").select("pos", life(F.col("_before")).alias("life"))
    came = events.where("kind = 'IN'").select("pos", life(F.col("pos")).alias("next"))
    moved = _last_lives(left.join(came, "pos").select("life", "next"))
    # A key holds a row if its last life has had any change that leaves one.
    fills = F.col("kind").isin("I", "U", "IN")
    held = (events.groupBy(*ROW).agg(F.max(F.when(starts, F.col("pos"))).alias("_start"),
                                     F.max(F.when(fills, F.col("pos"))).alias("_filled"))
            .where(F.col("_filled").isNotNull() & (F.col("_start").isNull() | (F.col("_filled") >= F.col("_start"))))
            .select(life(F.col("_start")).alias("life")))
    changes = (events.where(fills).select("pos", "columns", life(own).alias("life")).join(moved, "life", "left")
               .select("pos", "columns", F.coalesce("next", "life").alias("life")).join(held, "life", "left_semi"))
    newest = (changes.select("life", "pos", F.explode_outer("columns").alias("_c"))
              .groupBy("life", F.col("_c.name").alias("name"), F.col("_c").isNotNull().alias("_given"))
              .agg(F.max(F.struct("pos", "_c.value")).alias("_v")))
    column = F.when(F.col("_given"), F.struct("name", F.col("_v.value").alias("value")))
    return (newest.groupBy("life").agg(F.max("_v.pos").alias("pos"), F.array_sort(F.collect_list(column)).alias("columns"))
            .select("pos.*", "life.schema_name", "life.table_name", F.col("life.row_id").alias("keys"), "columns"))
