"""Message topics: Kafka, and Parquet folders holding the same columns as a stand-in.

A stand-in topic is a folder (or one file) of Parquet with Kafka's source columns: key, value,
topic, partition, offset, timestamp and timestampType. Read as a stream, each new file is new
data, so files play the role of appended offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqueduct.schemas import TOPIC_RECORD
from aqueduct.sources.files import stream_parquet


def kafka_source_options(servers: str, topic: str, group_id: str | None = None,
                         starting_offsets: str = "earliest",
                         max_offsets_per_trigger: int | None = None) -> dict:
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic,
               "startingOffsets": starting_offsets, "failOnDataLoss": "false"}
    if group_id:
        options["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_topic(spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
               starting_offsets: str = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream, from the earliest offset, tolerating expired offsets.

    ``max_offsets_per_trigger`` bounds each micro-batch, and so what one task of a keyed
    writer holds, when a backlog is replayed.
    """
    options = kafka_source_options(servers, topic, group_id, starting_offsets,
                                   max_offsets_per_trigger)
    return spark.readStream.format("kafka").options(**options).load()


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stand-in topic read as a bounded table."""
    return spark.read.schema(TOPIC_RECORD).parquet(path)


def stream_topic_table(spark: SparkSession, path: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stand-in topic read as a stream: a Parquet folder, or a single Parquet file."""
    return stream_parquet(spark, path, TOPIC_RECORD, max_files_per_trigger)
