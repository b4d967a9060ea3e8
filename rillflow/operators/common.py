"""Join and deduplication helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rillflow.session import work_root


def held(df: DataFrame) -> DataFrame:
    """A catalog table computed once and kept for all later plans of a job.

    Its size is then known, so Spark broadcasts it in joins if its bytes are
    under the session's limit and shuffles it otherwise.
    """
    df = df.persist()
    df.count()
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from there.

    Used where one computed layout (such as range partitions numbered by
    ``spark_partition_id``) feeds several branches of a plan: every branch
    then sees the same rows in the same slices, and a lost executor recovers
    from the checkpoint instead of recomputing a different layout.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, splits: int = 0) -> DataFrame:
    """Deal rows round-robin into ``splits`` partitions before CPU-heavy work.

    This is a full shuffle, for callers who know that a small table lies in
    fewer files than there are cores; 0 leaves the rows where they are read.
    """
    return df.repartition(splits) if splits and not df.isStreaming else df
