"""Joins whose keys may each hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def dealt_join(rows: DataFrame, lookup: DataFrame, on: list[str], size: str | None = None) -> DataFrame:
    """Inner join of ``rows`` to a ``lookup`` with one row for each key.

    A key that holds over a thousandth of all rows is dealt into pieces of that
    size, and its lookup row is copied to each piece, so that no task gets a hot key
    whole.  At most a thousand keys can be that large, so their list is broadcast.
    ``size`` names a column of the lookup with each key's number of rows; without it
    they are counted.  Both sides are read more than once and should be materialized.
    """
    most = max(rows.count() // HOT_SHARE, 1000)
    counts = rows.groupBy(*on).agg(F.count("*").alias("_n")) if size is None else lookup.select(*on, F.col(size).alias("_n"))
    hot = F.broadcast(counts.where(F.col("_n") > most).select(*on, (F.col("_n") / most).cast("long").alias("_last")))
    last = F.coalesce("_last", F.lit(0))
    dealt = rows.join(hot, on, "left").withColumn("_piece", F.monotonically_increasing_id() % (last + 1)).drop("_last")
    copied = lookup.join(hot, on, "left").withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).drop("_last")
    return dealt.join(copied, [*on, "_piece"]).drop("_piece")
