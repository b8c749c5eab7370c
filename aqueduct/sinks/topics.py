"""Message topics: Kafka, and Parquet stand-in folders with Kafka's columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kafka_sink_options(servers: str, topic: str) -> dict:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def write_topic(df: DataFrame, servers: str, topic: str, column: str = "value") -> None:
    """Publish a bounded table to Kafka, one message per row, without keys."""
    (df.select(F.col(column).alias("value")).write.format("kafka")
     .options(**kafka_sink_options(servers, topic)).save())


def stream_to_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str,
                    column: str = "value"):
    """A streaming writer that publishes ``column`` to Kafka without keys (at least once)."""
    return (stream.select(F.col(column).alias("value")).writeStream.format("kafka")
            .options(**kafka_sink_options(servers, topic))
            .option("checkpointLocation", checkpoint))


def as_topic_records(df: DataFrame, topic: str, column: str = "value",
                     partition: str | None = None) -> DataFrame:
    """Rows shaped like topic records (null key, binary value) for a stand-in topic folder.

    Offsets are unique per Spark partition position; ``partition`` names a column to use as the
    topic partition, else the Spark partition id is used.
    """
    part = F.col(partition) if partition else F.spark_partition_id()
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col(column).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic_table(df: DataFrame, path: str, topic: str, column: str = "value",
                      mode: str = "append") -> None:
    """Append messages to a stand-in topic folder, without keys."""
    as_topic_records(df, topic, column).write.mode(mode).parquet(path)
