"""The metric streams wired to Kafka, for clusters with the Kafka connector on the classpath.

Each function starts a query that runs until stopped (a trigger every ``trigger`` interval),
with its own checkpoint, and returns the running :class:`StreamingQuery`. Rejected messages go
to a folder with their partition, offset and payload.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from aqueduct.sources.topics import read_topic
from aqueduct.streaming.runner import run_stream
from aqueduct.streaming.transcode import (json_to_protobuf, kafka_topic_writer,
                                          protobuf_to_history, protobuf_to_latest)


def start_json_to_protobuf(spark: SparkSession, servers: str, source_topic: str,
                           target_topic: str, rejects: str, checkpoint: str,
                           trigger: str = "5 seconds",
                           max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Validate JSON readings from ``source_topic`` and publish Base64 proto3 text, keyless, to
    ``target_topic``."""
    stream = read_topic(spark, servers, source_topic,
                        max_offsets_per_trigger=max_offsets_per_trigger)
    writer = json_to_protobuf(stream, kafka_topic_writer(servers, target_topic), rejects)
    return run_stream(writer, checkpoint, processing_time=trigger)


def start_protobuf_landing(spark: SparkSession, servers: str, topic: str, root: str,
                           rejects: str, checkpoint: str, latest: bool = False,
                           group_id: str | None = None, trigger: str = "5 seconds",
                           max_offsets_per_trigger: int | None = None) -> StreamingQuery:
    """Decode Base64 proto3 readings from ``topic`` into one headerless CSV folder per metric
    name under ``root``: appended history, or with ``latest`` each name's latest batch."""
    stream = read_topic(spark, servers, topic, group_id=group_id,
                        max_offsets_per_trigger=max_offsets_per_trigger)
    build = protobuf_to_latest if latest else protobuf_to_history
    return run_stream(build(stream, root, rejects), checkpoint, processing_time=trigger)
