"""Small analytics: summary statistics, keyed means, range expansion,
interval coalescing and total ordering with positions.

Interval coalescing and global positions use the same skew-safe scheme:
range-partition by the sort order so that any key (or the whole table) is
spread over many tasks, summarize each slice in a table of at most
``keys + partitions`` rows, and carry the summaries of earlier slices into
later ones.  No key or group is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillflow.operators.common import materialize


def summary_stats(df: DataFrame, col: str) -> DataFrame:
    """Global sum, mean, maximum and count of non-null values of ``col``."""
    return df.agg(F.sum(col).alias("total"), F.count(col).alias("n"),
                  F.max(col).alias("max_value")).select(
        "total", (F.col("total").cast("double") / F.col("n")).alias("mean"), "max_value", "n")


def mean_by_key(df: DataFrame, key: str, col: str) -> DataFrame:
    """Mean and count of ``col`` per non-null key (partial aggregation per task)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.avg(col).cast("double").alias("mean"), F.count(F.lit(1)).alias("n")))


EXPAND_CHUNK = 100_000


def expand_range(df: DataFrame, col: str, out: str = "k") -> DataFrame:
    """Rows ``1 .. x`` for each row's ``x``; none when ``x < 1``.

    Chunks of ``EXPAND_CHUNK`` numbers come first and are dealt over all tasks,
    so no array is longer than that and a large ``x`` doesn't hold up one task.
    """
    x = F.col(col).cast("bigint")
    chunk = F.lit(EXPAND_CHUNK).cast("bigint")
    starts = F.when(x >= 1, F.sequence(F.lit(0).cast("bigint"), F.floor((x - 1) / chunk)))
    chunks = df.withColumn(out, F.explode(starts)).hint("rebalance")
    first = F.col(out) * chunk
    return chunks.withColumn(out, F.explode(F.sequence(first + 1, F.least(first + chunk, x))))


def _slices(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Range slices numbered by partition, checkpointed so all branches agree."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *[F.col(b) for b in by], *order).withColumn(
        "_pid", F.spark_partition_id()))


def _by_cond(left: DataFrame, right: DataFrame, by: list[str], prefix: str) -> Column:
    cond = left["_pid"] == right[prefix + "pid"]
    for b in by:
        cond = cond & left[b].eqNullSafe(right[prefix + b])
    return cond


def merge_intervals(df: DataFrame, start: str, end: str, by: list[str] | None = None) -> DataFrame:
    """Coalesce closed intervals that overlap or touch, per ``by`` key.

    ``[1,2]`` and ``[2,3]`` merge; ``[1,2]`` and ``[3,4]`` do not.  Output:
    ``by, start, end`` with one row per merged interval.

    Rows are range-partitioned by ``(by, start, end)``.  An interval opens a
    new group when its start is past every earlier end of its key: the
    largest end of earlier slices (a carry from the slice summaries) and of
    earlier rows of its own slice.  Each row then takes the start of the
    group it belongs to, again from its slice or carried from earlier
    slices, and a final aggregate per group gives the merged interval.
    """
    by = list(by or [])
    s, e = F.col(start), F.col(end)
    ranged = _slices(df.select(*by, s.alias("_s"), e.alias("_e")), by,
                     [F.col("_s"), F.col("_e")])
    # Carry 1: largest end of the key in earlier slices.
    summary = ranged.groupBy("_pid", *by).agg(F.max("_e").alias("_slice_end"))
    key_w = Window.partitionBy(*by).orderBy("_pid") if by else Window.orderBy("_pid")
    earlier = key_w.rowsBetween(Window.unboundedPreceding, -1)
    carry_end = summary.select(
        F.col("_pid").alias("_c_pid"), *[F.col(b).alias("_c_" + b) for b in by],
        F.max("_slice_end").over(earlier).alias("_carry_end"))
    rows = ranged.join(carry_end, _by_cond(ranged, carry_end, by, "_c_"), "left").drop(
        "_c_pid", *["_c_" + b for b in by])
    slice_w = Window.partitionBy("_pid", *by).orderBy("_s", "_e")
    before = slice_w.rowsBetween(Window.unboundedPreceding, -1)
    reach = F.greatest(F.col("_carry_end"), F.max("_e").over(before))
    flagged = rows.withColumn("_opens", reach.isNull() | (F.col("_s") > reach))
    # Carry 2: start of the group still open at the end of earlier slices.
    opened = flagged.withColumn("_open_start", F.when(F.col("_opens"), F.col("_s")))
    last_open = opened.groupBy("_pid", *by).agg(F.max("_open_start").alias("_slice_open"))
    carry_open = last_open.select(
        F.col("_pid").alias("_g_pid"), *[F.col(b).alias("_g_" + b) for b in by],
        F.max("_slice_open").over(earlier).alias("_carry_open"))
    grouped = opened.join(carry_open, _by_cond(opened, carry_open, by, "_g_"), "left")
    upto = slice_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_start = F.coalesce(F.max("_open_start").over(upto), F.col("_carry_open"))
    tagged = grouped.withColumn("_group", group_start)
    return (tagged.groupBy(*by, "_group")
            .agg(F.min("_s").alias(start), F.max("_e").alias(end))
            .select(*by, start, end))


def latest_before(df: DataFrame, by: list[str], order: list[str], mark: Column, name: str) -> DataFrame:
    """Add the latest non-null ``mark`` among the rows before each one, per ``by`` key.

    ``order`` names unique positions within a key; marks must rise with them.
    NULL keys equal each other.  Neither a key nor the whole table is gathered
    into one task: slices pass on their largest mark.
    """
    ranged = _slices(df.withColumn("_mark", mark), by, [F.col(c) for c in order])
    slices = ranged.groupBy("_pid", *by).agg(F.max("_mark").alias("_slice_mark"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = slices.select(F.col("_pid").alias("_c_pid"), *[F.col(b).alias("_c_" + b) for b in by],
                          F.max("_slice_mark").over(earlier).alias("_carry"))
    rows = ranged.join(carry, _by_cond(ranged, carry, by, "_c_"), "left")
    before = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(name, F.coalesce(F.max("_mark").over(before), F.col("_carry"))).select(*df.columns, name)


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row's 1-based place in a total order, computed without one big task.

    Rows are range-partitioned by the order and numbered as they lie sorted in
    their slice; each slice adds the row count of all earlier slices (a table of
    one row per slice).
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The lower 33 bits of the id are the row's place within its partition.
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                         .withColumn("_pid", F.spark_partition_id()).withColumn("_local", place + 1))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        F.col("_pid").alias("_o_pid"),
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    joined = ranged.join(F.broadcast(offsets), ranged["_pid"] == offsets["_o_pid"], "inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_pid", "_o_pid", "_offset", "_local")
