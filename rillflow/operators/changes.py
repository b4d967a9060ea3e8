"""Database change-log entries to normalized change records.

An entry is one log event: a header (log file and offset, execute time,
length, source type, schema and table), an entry type (transaction begin,
row data, transaction end), an event type and, for row data, a list of rows
with before and after images.  A column of an image is
``struct<index, name, sql_type, value, is_key, is_null, updated>``.

Every operator here is a stateless, per-entry column transformation
(``posexplode``, ``filter``, ``transform``, ``array_sort``), so the work is
spread over all partitions with no shuffle except the deduplication of
redelivered entries.  Record order is explicit: every record carries
``(log_file, log_offset, row_index)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillflow.functions.time import minute_of

COLUMN_TYPE = ("struct<index:int,name:string,sql_type:int,value:string,"
               "is_key:boolean,is_null:boolean,updated:boolean>")
COLUMNS_TYPE = f"array<{COLUMN_TYPE}>"

ENTRY_TYPE = ("struct<batch_id:bigint,log_file:string,log_offset:bigint,execute_time:bigint,event_length:bigint,"
              "source_type:string,schema_name:string,table_name:string,entry_type:string,event_type:string,sql:string,"
              "ddl_schema_name:string,thread_id:bigint,transaction_id:string,"
              f"rows:array<struct<before:{COLUMNS_TYPE},after:{COLUMNS_TYPE}>>>")

# Event type names and their one- or two-letter change codes.
CHANGE_CODES = {
    "INSERT": "I", "UPDATE": "U", "DELETE": "D",
    "CREATE": "C", "ALTER": "A", "ERASE": "E", "TRUNCATE": "T", "RENAME": "R",
    "CINDEX": "CI", "DINDEX": "DI",
    "QUERY": "Q",
}
DML_CODES = ("I", "U", "D")
DDL_CODES = ("C", "A", "E", "T", "R", "CI", "DI")

POSITION = ["log_file", "log_offset"]
RECORD_KEY = ["log_file", "log_offset", "row_index"]

# Lag above which a change is labelled MEDIA rather than BASE, in ms.
MEDIA_LAG_MS = 100_000


def change_code(event_type: Column) -> Column:
    """Change code of an event type name; NULL for unknown names."""
    pairs = []
    for name, code in CHANGE_CODES.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.element_at(F.create_map(*pairs), F.coalesce(event_type, F.lit("")))


def distinct_slim(entries: DataFrame, *columns: Column | str) -> DataFrame:
    """The given columns of one entry per log position.

    Copies are alike, so filters and column choices may come first: only what
    they leave is read and shuffled to remove copies.
    """
    return entries.select(*POSITION, *columns).dropDuplicates(POSITION)


def distinct_entries(entries: DataFrame) -> DataFrame:
    """One entry per log position, from the earliest batch that holds it.

    Redelivered entries repeat a position; they are copies, so any one may
    stand for the others.  ``batch_id`` becomes the smallest batch holding
    the position.
    """
    cols = [c for c in entries.columns if c not in POSITION]
    return (entries.groupBy(*POSITION)
            .agg(F.min_by(F.struct(*cols), F.col("batch_id")).alias("_e"))
            .select(*POSITION, "_e.*"))


def coded(entries: DataFrame) -> DataFrame:
    """Row-data entries with their change ``code``."""
    return (entries.where(F.col("entry_type") == "ROWDATA")
            .withColumn("code", change_code(F.col("event_type"))))


def classify(entries: DataFrame) -> DataFrame:
    """Row-data entries coded and marked as data (DML) or schema (DDL) changes."""
    c = distinct_slim(coded(entries), "event_type", "code")
    code = F.col("code")
    return c.select(*POSITION, "event_type", "code",
                    F.coalesce(code.isin(*DML_CODES), F.lit(False)).alias("is_dml"),
                    F.coalesce(code.isin(*DDL_CODES), F.lit(False)).alias("is_ddl"))


def data_entries(entries: DataFrame) -> DataFrame:
    """Entries carrying data or schema changes; markers and QUERY are dropped."""
    et = F.col("event_type")
    return distinct_slim(entries.where((F.col("entry_type") == "ROWDATA") & et.isNotNull() & (et != "QUERY")),
                         "schema_name", "table_name", "event_type", "execute_time", "event_length",
                         F.size("rows").cast("int").alias("n_rows"))


def ddl_changes(entries: DataFrame) -> DataFrame:
    """One record per schema-change entry, with its statement and schema."""
    return distinct_slim(coded(entries).where(F.col("code").isin(*DDL_CODES)), "schema_name", "table_name", "code",
                         "execute_time", F.col("event_length").alias("size"), "sql", "ddl_schema_name")


def explode_rows(entries: DataFrame) -> DataFrame:
    """One record per changed row of I, U and D entries, with ``before``/``after``.

    ``size`` is the entry length divided by its row count, toward zero.
    """
    c = coded(distinct_entries(entries)).where(F.col("code").isin(*DML_CODES))
    n = F.size("rows")
    return c.select(
        *POSITION, "batch_id", "schema_name", "table_name", "code", "execute_time",
        "source_type", F.expr("event_length div size(rows)").alias("size"),
        F.posexplode("rows").alias("row_index", "_row"),
    ).where(n > 0).select(
        *POSITION, F.col("row_index").cast("int").alias("row_index"), "batch_id",
        "schema_name", "table_name", "code", "execute_time", "source_type", "size",
        F.col("_row.before").alias("before"), F.col("_row.after").alias("after"))


def normalized(cols: Column) -> Column:
    """Columns sorted by index, ``updated`` set and flagged nulls made NULL."""
    fixed = F.transform(cols, lambda c: F.struct(
        c["index"].alias("index"), c["name"].alias("name"), c["sql_type"].alias("sql_type"),
        F.when(F.coalesce(c["is_null"], F.lit(False)), F.lit(None).cast("string"))
         .otherwise(c["value"]).alias("value"),
        c["is_key"].alias("is_key"), c["is_null"].alias("is_null"),
        F.lit(True).alias("updated")))
    return F.array_sort(F.coalesce(fixed, F.array().cast(COLUMNS_TYPE)))


def _is_key(c: Column) -> Column:
    return F.coalesce(c["is_key"], F.lit(False))


def keys_of(image: Column) -> Column:
    return F.filter(image, _is_key)


def non_keys_of(image: Column) -> Column:
    return F.filter(image, lambda c: ~_is_key(c))


def _same_name(arr: Column, name: Column) -> Column:
    """First element of ``arr`` named ``name``, or NULL."""
    return F.try_element_at(F.filter(arr, lambda x: x["name"] == name), F.lit(1))


def _names_absent(arr: Column, other: Column) -> Column:
    """Elements of ``arr`` whose name appears nowhere in ``other``."""
    return F.filter(arr, lambda a: ~F.exists(F.coalesce(other, F.array().cast(COLUMNS_TYPE)),
                                             lambda b: b["name"] == a["name"]))


def _overlay(base: Column, top: Column) -> Column:
    """``base`` with same-named ``top`` columns swapped in, plus ``top``-only ones."""
    replaced = F.transform(base, lambda b: F.coalesce(_same_name(top, b["name"]), b))
    return F.concat(replaced, _names_absent(top, base))


def row_images(rows: DataFrame) -> DataFrame:
    """Insert and delete rows split into ``keys`` and ``columns``."""
    r = rows.where(F.col("code").isin("I", "D"))
    image = F.when(F.col("code") == "I", F.col("after")).otherwise(F.col("before"))
    return r.withColumn("_img", image).withColumn(
        "keys", normalized(keys_of(F.col("_img")))).withColumn(
        "columns", normalized(non_keys_of(F.col("_img")))).drop("_img")


def update_images(rows: DataFrame) -> DataFrame:
    """Update rows: keys overlaid before-by-after; columns by source type.

    MySQL sends full after images, so columns are the after image's non-key
    columns.  Oracle may send minimal after images, so its columns are the
    before image's non-key columns overlaid by the after image.
    """
    r = rows.where(F.col("code") == "U")
    before, after = F.col("before"), F.col("after")
    keys = _overlay(keys_of(before), keys_of(after))
    oracle_cols = _overlay(non_keys_of(before), non_keys_of(after))
    cols = F.when(F.col("source_type") == "ORACLE", oracle_cols).otherwise(non_keys_of(after))
    return (r.withColumn("keys", normalized(keys))
            .withColumn("columns", normalized(cols)))


def key_changes(updates: DataFrame) -> DataFrame:
    """Update rows with ``key_changed`` and the old key values when it changed."""
    old = normalized(keys_of(F.col("before")))
    u = updates.withColumn("_old", old)
    differs = (F.size("_old") != F.size("keys")) | F.exists(
        F.arrays_zip(F.col("_old").alias("o"), F.col("keys").alias("n")),
        lambda z: ~(z["o"]["name"].eqNullSafe(z["n"]["name"])
                    & z["o"]["value"].eqNullSafe(z["n"]["value"])))
    return (u.withColumn("key_changed", F.coalesce(differs, F.lit(False)))
            .withColumn("old_keys", F.when(F.col("key_changed"), F.col("_old"))
                        .otherwise(F.array().cast(COLUMNS_TYPE)))
            .drop("_old"))


def row_records(entries: DataFrame) -> DataFrame:
    """All I, U and D rows with keys, columns and old keys."""
    rows = explode_rows(entries)
    ins_del = row_images(rows).withColumn("old_keys", F.array().cast(COLUMNS_TYPE))
    upd = key_changes(update_images(rows)).drop("key_changed")
    return ins_del.unionByName(upd)


RECORD_COLUMNS = ["log_file", "log_offset", "row_index", "schema_name", "table_name",
                  "event_type", "execute_time", "size", "sql", "ddl_schema_name",
                  "old_keys", "keys", "columns"]


def change_records(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantine)``: normalized change records and keyless rows.

    Records hold one row per changed row plus one per schema change.  Rows
    without key columns go to the quarantine with ``reason`` instead.
    """
    rows = row_records(entries)
    keyed = rows.where(F.size("keys") > 0).select(
        *RECORD_KEY, "schema_name", "table_name", F.col("code").alias("event_type"),
        "execute_time", "size", F.lit(None).cast("string").alias("sql"),
        F.lit(None).cast("string").alias("ddl_schema_name"), "old_keys", "keys", "columns")
    empty = F.array().cast(COLUMNS_TYPE)
    ddl = ddl_changes(entries).select(
        *POSITION, F.lit(0).alias("row_index"), "schema_name", "table_name",
        F.col("code").alias("event_type"), "execute_time", "size", "sql", "ddl_schema_name",
        empty.alias("old_keys"), empty.alias("keys"), empty.alias("columns"))
    quarantine = rows.where(F.size("keys") == 0).select(
        *RECORD_KEY, "batch_id", "schema_name", "table_name", "code",
        F.lit("no_primary_key").alias("reason"))
    return keyed.select(*RECORD_COLUMNS).unionByName(ddl.select(*RECORD_COLUMNS)), quarantine


def fail_on_keyless(quarantine: DataFrame) -> None:
    """Fail-mode check: stop at the first change row without a key."""
    first = quarantine.select(*RECORD_KEY).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"change row without primary key at {r.log_file}:{r.log_offset} "
                         f"row {r.row_index}")


def normalize_columns(records: DataFrame) -> DataFrame:
    """One row per key or column of each record, ranked by index."""
    combined = F.array_sort(F.concat("keys", "columns"))
    return records.select(*RECORD_KEY, F.posexplode(combined).alias("_pos", "_c")).select(
        *RECORD_KEY, F.col("_c.index").alias("index"), (F.col("_pos") + 1).cast("int")
        .alias("position"), F.col("_c.name").alias("name"), F.col("_c.sql_type").alias("sql_type"),
        F.col("_c.is_key").alias("is_key"), F.col("_c.value").alias("value"))


def column_diffs(rows: DataFrame, mode: str = "FIELD") -> DataFrame:
    """Before and after values per column of update rows.

    ``ROW`` mode marks every column updated; ``FIELD`` mode keeps the after
    image's flag and is false for columns missing from the after image.
    """
    if mode not in ("FIELD", "ROW"):
        raise ValueError(f"unknown diff mode {mode!r}")
    u = rows.where(F.col("code") == "U")
    before = F.coalesce(F.col("before"), F.array().cast(COLUMNS_TYPE))
    after = F.coalesce(F.col("after"), F.array().cast(COLUMNS_TYPE))
    names = F.array_distinct(F.concat(F.transform(before, lambda c: c["name"]),
                                      F.transform(after, lambda c: c["name"])))
    x = u.select(*RECORD_KEY, before.alias("_b"), after.alias("_a"),
                 F.explode(names).alias("name"))
    b = _same_name(F.col("_b"), F.col("name"))
    a = _same_name(F.col("_a"), F.col("name"))

    def value(c: Column) -> Column:
        return F.when(F.coalesce(c["is_null"], F.lit(False)), F.lit(None).cast("string")) \
                .otherwise(c["value"])

    updated = F.lit(True) if mode == "ROW" else F.when(a.isNull(), F.lit(False)) \
        .otherwise(a["updated"])
    return x.select(*RECORD_KEY, "name",
                    (F.coalesce(b["is_key"], F.lit(False)) | F.coalesce(a["is_key"], F.lit(False)))
                    .alias("is_key"),
                    value(b).alias("before_value"), value(a).alias("after_value"),
                    updated.alias("updated"))


def oracle_backfill(rows: DataFrame) -> DataFrame:
    """Non-key before values that Oracle updates take because the after image omits them."""
    u = rows.where((F.col("code") == "U") & (F.col("source_type") == "ORACLE"))
    missing = _names_absent(non_keys_of(F.col("before")), F.col("after"))
    return u.select(*RECORD_KEY, F.explode(missing).alias("_c")).select(
        *RECORD_KEY, F.col("_c.name").alias("name"), F.col("_c.index").alias("index"),
        F.when(F.coalesce(F.col("_c.is_null"), F.lit(False)), F.lit(None).cast("string"))
        .otherwise(F.col("_c.value")).alias("value"))


def log_position(log_file: Column, log_offset: Column, execute_time: Column) -> Column:
    """``file:offset:ms(yyyy-MM-dd HH:mm:ss)`` with the time in the session zone (UTC)."""
    when = F.date_format(F.timestamp_millis(execute_time), "yyyy-MM-dd HH:mm:ss")
    return F.concat(log_file, F.lit(":"), log_offset.cast("string"), F.lit(":"),
                    execute_time.cast("string"), F.lit("("), when, F.lit(")"))


def batch_summary(entries: DataFrame) -> DataFrame:
    """Per delivery batch: distinct entries, bytes, first and last log position."""
    e = entries.dropDuplicates(["batch_id", *POSITION])
    pos = F.struct("log_file", "log_offset", "execute_time")
    agg = e.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("event_length").alias("total_bytes"),
        F.min(pos).alias("_first"), F.max(pos).alias("_last"))
    return agg.select(
        "batch_id", "entries", "total_bytes",
        log_position(F.col("_first.log_file"), F.col("_first.log_offset"),
                     F.col("_first.execute_time")).alias("first_position"),
        log_position(F.col("_last.log_file"), F.col("_last.log_offset"),
                     F.col("_last.execute_time")).alias("last_position"))


def replication_lag(entries: DataFrame, now_ms: int | None = None) -> DataFrame:
    """Lag of each data or schema change behind ``now_ms`` (default: newest entry)."""
    if now_ms is None:
        now_ms = entries.agg(F.max("execute_time")).first()[0]
    d = data_entries(entries)
    lag = F.lit(now_ms).cast("bigint") - F.col("execute_time")
    return d.select(*POSITION, "execute_time", lag.alias("lag_ms")).withColumn(
        "label", F.when(F.col("lag_ms") > MEDIA_LAG_MS, F.lit("MEDIA")).otherwise(F.lit("BASE")))


def transaction_markers(entries: DataFrame) -> DataFrame:
    """Transaction begin and end markers with their positions."""
    et = F.col("entry_type")
    return distinct_slim(
        entries.where(et.isin("TRANSACTIONBEGIN", "TRANSACTIONEND")),
        F.when(et == "TRANSACTIONBEGIN", F.lit("begin")).otherwise(F.lit("end")).alias("kind"), "execute_time",
        F.when(et == "TRANSACTIONBEGIN", F.col("thread_id")).alias("thread_id"),
        F.when(et == "TRANSACTIONEND", F.col("transaction_id")).alias("transaction_id"))


def volume_by_table(entries: DataFrame) -> DataFrame:
    """Change records and bytes per table, change type and UTC minute."""
    n = F.size("rows")
    changed = distinct_slim(coded(entries).where(F.col("code").isin(*DML_CODES) & (n > 0)), "schema_name", "table_name",
                            "code", "execute_time", n.alias("n"), F.expr("event_length div size(rows)").alias("size"))
    rows = changed.select("schema_name", "table_name", "code", "execute_time", "size", "n")
    ddl = ddl_changes(entries).select("schema_name", "table_name", "code", "execute_time", "size",
                                      F.lit(1).alias("n"))
    minute = minute_of(F.col("execute_time"))
    return (rows.unionByName(ddl).withColumn("minute", minute)
            .groupBy("schema_name", "table_name", "code", "minute")
            .agg(F.sum("n").alias("records"), F.sum(F.col("size") * F.col("n")).alias("bytes")))


def batch_messages(entries: DataFrame) -> DataFrame:
    """One JSON message per delivery batch holding its entries in log order.

    A message is the batch itself, so its size is bounded by the change
    source's fetch size per delivery batch.
    """
    e = entries.dropDuplicates(["batch_id", *POSITION])
    cols = [c for c in entries.columns]
    agg = e.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_entries"), F.sum("event_length").alias("total_bytes"),
        F.array_sort(F.collect_list(F.struct(*cols))).alias("_entries"))
    return agg.select("batch_id", "n_entries", "total_bytes",
                      F.to_json("_entries", {"ignoreNullFields": "false"}).alias("message"))


def message_entries(messages: DataFrame, column: str = "message") -> DataFrame:
    """The log entries of messages in the form of :func:`batch_messages`; other texts give none."""
    entries = F.from_json(column, f"array<{ENTRY_TYPE}>")
    return messages.select(F.explode(entries).alias("_e")).where("_e.log_file IS NOT NULL").select("_e.*")
