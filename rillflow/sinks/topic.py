"""Topic sinks: publish keyed messages with the Kafka data source.

Message encoding lives with the operators (``sync.table_messages``,
``changes.batch_messages``); these functions only move ``key, value`` rows to
a topic, so the encoding can be tested over files.  They need the Kafka
connector on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value`` text columns as the Kafka sink expects them."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def topic_sink(df: DataFrame, servers: str, topic: str, key: str = "msg_key",
               value: str = "value") -> None:
    """Publish every row as one message; the write succeeds only once all are sent."""
    (as_messages(df, key, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def topic_stream_sink(df: DataFrame, servers: str, topic: str, checkpoint: str,
                      key: str = "msg_key", value: str = "value"):
    """Publish a stream of rows; progress is acknowledged through the checkpoint."""
    return (as_messages(df, key, value).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("topic", topic)
            .option("checkpointLocation", checkpoint).start())
