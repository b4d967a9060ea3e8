"""Warehouse loads: stamp extracts, land runs, pick the latest row per key, upsert.

Layers:

* landing: stamped extract rows, one partition per run label ``data_date``;
* increment: the newest landing row per warehouse key ``dw_key``;
* snapshot: one current row per ``dw_key``; the increment always wins and
  nothing is deleted;
* history (chain): every distinct version of a key with half-open validity;
* ledger (trans): runs appended once each.

"Latest row per key" is a ``max`` over a struct whose leading fields are the
ordering columns, so it is a partial (map-side combined) aggregate and a hot
key never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SOURCE_COLUMNS = ["member_id", "member_name", "email", "tier", "points", "city", "status",
                  "updated_at", "referrer_code"]
SNAPSHOT_COLUMNS = ["dw_key", "dw_updated_at", *SOURCE_COLUMNS]
VERSION_COLUMNS = ["member_name", "email", "tier", "points", "city", "status", "referrer_code"]

# Which of a key's rows in one run is its newest: the largest by these columns, NULL lowest.
NEWEST = ["dw_updated_at", "updated_at", "points"]


def reversed_key(key: Column) -> Column:
    """Warehouse key: the key as decimal text, characters reversed (120 -> '021')."""
    return F.reverse(key.cast("string"))


def select_where(df: DataFrame, columns: list[str] | None = None,
                 condition: str | None = None) -> DataFrame:
    """User column list and SQL condition; defaults keep all columns and rows."""
    out = df.where(F.expr(condition)) if condition else df
    return out.select(*columns) if columns else out


def stamp_rows(df: DataFrame, key: str, at: Column, columns: list[str]) -> DataFrame:
    """Prepend ``dw_key`` and ``dw_updated_at`` to rows with a non-null key."""
    return df.where(F.col(key).isNotNull()).select(
        reversed_key(F.col(key)).alias("dw_key"), at.alias("dw_updated_at"), *columns)


def null_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows rejected by :func:`stamp_rows` because their key is NULL."""
    return df.where(F.col(key).isNull())


def stamped_extract(extracts: DataFrame, run: str | None = None,
                    columns: list[str] | None = None, condition: str | None = None,
                    key: str = "member_id") -> DataFrame:
    """Stamped rows of one run (or of every run when ``run`` is None)."""
    src = extracts if run is None else extracts.where(F.col("data_date") == run)
    src = select_where(src, None, condition)
    cols = columns or [c for c in SOURCE_COLUMNS if c in extracts.columns]
    return stamp_rows(src, key, F.col("extracted_at"), [*cols, "data_date"])


def landing_after(landing: DataFrame, cutoff: str) -> DataFrame:
    """Landing rows of runs strictly after ``cutoff`` (a partition filter)."""
    return landing.where(F.col("data_date") > F.lit(cutoff))


def _latest(df: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in group and c not in order]
    best = F.max(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*group).agg(best).select(*group, *[f"_best.{c}" for c in order + rest])


def latest_per_key(landing: DataFrame) -> DataFrame:
    """Newest row per ``dw_key``: latest load time, then ``updated_at`` (NULL
    lowest), then largest ``points``."""
    out = _latest(landing, ["dw_key"], NEWEST)
    return out.select(*landing.columns)


def untouched_rows(snapshot: DataFrame, increment: DataFrame) -> DataFrame:
    """Snapshot rows whose key the increment does not touch."""
    return snapshot.join(increment.select("dw_key"), "dw_key", "left_anti")


def upsert_snapshot(snapshot: DataFrame | None, increment: DataFrame,
                    columns: list[str] = SNAPSHOT_COLUMNS) -> DataFrame:
    """Increment rows plus untouched snapshot rows, aligned by column name."""
    inc = increment.select(*[c for c in columns if c in increment.columns])
    if snapshot is None:
        return inc.select(*[F.col(c) if c in inc.columns else F.lit(None).alias(c)
                            for c in columns])
    kept = untouched_rows(snapshot, inc)
    merged = inc.unionByName(kept, allowMissingColumns=True)
    return merged.select(*columns)


def latest_over_runs(landing: DataFrame, order: list[str] = NEWEST) -> DataFrame:
    """Final row per key after loading every run in label order.

    Loading runs one after another leaves, for each key, the winner of the
    last run that holds it; so one aggregate ordered by ``data_date`` and then
    ``order`` gives the same snapshot in one pass.
    """
    return _latest(landing, ["dw_key"], ["data_date", *order]).select(*landing.columns)


def chain_history(snapshot: DataFrame | None, landing: DataFrame, compared: list[str] = VERSION_COLUMNS,
                  order: list[str] = NEWEST) -> DataFrame:
    """Type-2 history: versions of each key with ``[valid_from, valid_to)``.

    Versions are the snapshot row, then the latest row of each run by ``order``,
    in order of load time; a version equal to the previous one in the
    ``compared`` columns merges into it.  A key has at most one version per run,
    so the windows below hold a bounded number of rows per key.  ``data_date``
    names the run that brought a version, '' for the snapshot.
    """
    versions = _latest(landing, ["dw_key", "data_date"], order).withColumnRenamed("data_date", "_run")
    if snapshot is not None:
        held = snapshot.select(*[c for c in snapshot.columns if c in landing.columns], F.lit("").alias("_run"))
        versions = versions.unionByName(held, allowMissingColumns=True)
    w = Window.partitionBy("dw_key").orderBy("dw_updated_at", "_run")
    same = F.row_number().over(w) > 1
    for c in compared:
        same = same & F.lag(c).over(w).eqNullSafe(F.col(c))
    changed = versions.withColumn("_same", same).where(~F.col("_same"))
    columns = [c for c in landing.columns if c not in ("dw_updated_at", "data_date")]
    return changed.select(*columns, F.col("_run").alias("data_date"), F.col("dw_updated_at").alias("valid_from"),
                          F.lead("dw_updated_at").over(w).alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def snapshot_drift(snapshot: DataFrame, landing: DataFrame) -> DataFrame:
    """Members that the snapshot lacks, has in excess, or holds with other values than the source.

    The source's row of a key is its newest over all runs; of equally new rows,
    the smallest by the compared columns.
    """
    compared = [*[c for c in VERSION_COLUMNS if c != "referrer_code"], "updated_at"]
    row = F.struct(*compared, "member_id")
    newest = (landing.groupBy("dw_key", *NEWEST).agg(F.min(row).alias("_row"))
              .groupBy("dw_key").agg(F.max(F.struct(*NEWEST, "_row")).alias("_best"))
              .select("dw_key", F.col("_best._row").alias("source")))
    both = newest.join(snapshot.select("dw_key", row.alias("held")), "dw_key", "full")
    status = F.when(F.col("held").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("different")
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"source.{c}").eqNullSafe(F.col(f"held.{c}")), F.lit(c)) for c in compared]))
    none = F.array().cast("array<string>")
    return (both.select("dw_key", F.coalesce("source.member_id", "held.member_id").alias("member_id"),
                        status.alias("status"), differs.alias("differing"))
            .where((F.col("status") != "different") | (F.size("differing") > 0))
            .withColumn("differing", F.when(F.col("status") == "different", F.col("differing")).otherwise(none)))


def precheck(extracts: DataFrame, key: str = "member_id") -> DataFrame:
    """Violation counts per run and check; every run gets every check."""
    per_run = extracts.groupBy("data_date").agg(
        F.count_if(F.col(key).isNull()).alias("null_key"),
        F.count_if(F.col("updated_at").isNull()).alias("null_updated_at"),
        F.count_if(F.col("points") < 0).alias("negative_points"))
    dups = (extracts.where(F.col(key).isNotNull()).groupBy("data_date", key).count()
            .where(F.col("count") > 1).groupBy("data_date")
            .agg(F.count(F.lit(1)).alias("duplicate_key")))
    both = per_run.join(dups, "data_date", "left").fillna(0, ["duplicate_key"])
    checks = ["null_key", "duplicate_key", "null_updated_at", "negative_points"]
    stacked = both.select("data_date", F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("violations"))
        for c in checks])).alias("_c"))
    return stacked.select("data_date", "_c.check", "_c.violations",
                          (F.col("_c.violations") == 0).alias("passed"))


def row_counts(landing: DataFrame, snapshot: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Per run: rows landed, distinct keys in the increment, snapshot size after it.

    ``runs`` names all runs in ``data_date``, so that those which landed nothing count too.

    A key enters the snapshot at its first run (or is there from the start),
    so the snapshot size after run r is a running count of first appearances
    up to r; no run has to be replayed.  The running count runs over one row
    per run label.
    """
    landed = landing.groupBy("data_date").agg(
        F.count(F.lit(1)).alias("landed"), F.countDistinct("dw_key").alias("increment"))
    if runs is not None:
        landed = runs.select("data_date").distinct().join(landed, "data_date", "left").fillna(
            0, ["landed", "increment"])
    first_seen = (snapshot.select("dw_key", F.lit("").alias("_label"))
                  .unionByName(landing.select("dw_key", F.col("data_date").alias("_label")))
                  .groupBy("dw_key").agg(F.min("_label").alias("_label")))
    entered = (first_seen.groupBy("_label").agg(F.count(F.lit(1)).alias("_new"))
               .unionByName(landed.select(F.col("data_date").alias("_label"),
                                          F.lit(0).cast("bigint").alias("_new")))
               .groupBy("_label").agg(F.sum("_new").alias("_new")))
    upto = Window.orderBy("_label").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = entered.select(F.col("_label").alias("data_date"),
                            F.sum("_new").over(upto).alias("snapshot"))
    return landed.join(totals, "data_date", "inner").select(
        "data_date", "landed", "increment", "snapshot")


def ledger_runs(df: DataFrame, at: str, label: str = "run_label") -> DataFrame:
    """Rows labelled with the UTC day of ``at`` as ``yyyyMMdd``."""
    return df.withColumn(label, F.date_format(F.col(at), "yyyyMMdd"))


def not_yet_loaded(runs: DataFrame, loaded_labels: DataFrame, label: str = "run_label") -> DataFrame:
    """Rows of runs whose label the ledger does not hold yet.

    The loaded labels, one row per run, are a small side that Spark broadcasts.
    """
    labels = loaded_labels.select(label).distinct()
    return runs.join(labels, label, "left_anti")
