"""Metric streams: JSON topic to protobuf topic, and protobuf topic to per-metric CSV folders.

Both stages are stateless per micro-batch. Each batch is held in memory while its accepted
rows and its rejects are written, so the source is decoded once per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.protobuf import base64_text, encode_metric
from aqueduct.plans.metrics import decode_proto_messages, parse_json_messages
from aqueduct.schemas import METRIC_FIELDS
from aqueduct.sinks.keyed import write_history_by_key, write_latest_by_key
from aqueduct.sinks.topics import as_topic_records
from aqueduct.streaming.runner import route_batches, write_batch

# Folder column holding a copy of metricName: partitioning removes its column from the files.
METRIC_FOLDER = "metric"

TopicWriter = Callable[[DataFrame, int], None]
BatchSink = Callable[[DataFrame, int], None]


def topic_folder_writer(path: str, topic: str) -> TopicWriter:
    """A stand-in topic: each batch's messages under ``batch_id=<n>``, keyless."""
    def write(messages: DataFrame, batch_id: int) -> None:
        write_batch(as_topic_records(messages, topic), batch_id, path)
    return write


def kafka_topic_writer(servers: str, topic: str) -> TopicWriter:
    """Kafka: each batch's messages appended to ``topic`` without keys (at least once)."""
    def write(messages: DataFrame, batch_id: int) -> None:
        (messages.select("value").write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    return write


def _write_rejects(rejects: DataFrame, batch_id: int, path: str) -> None:
    write_batch(rejects.select("partition", "offset", "payload"), batch_id, path)


def json_to_protobuf_sink(publish: TopicWriter, rejects_path: str) -> BatchSink:
    """The micro-batch sink of :func:`json_to_protobuf`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_json_messages(batch).persist()
        try:
            accepted = parsed.where("accepted")
            encoded = accepted.select(
                base64_text(encode_metric(*METRIC_FIELDS)).alias("value"))
            publish(encoded, batch_id)
            _write_rejects(parsed.where(~F.col("accepted")), batch_id, rejects_path)
        finally:
            parsed.unpersist()
    return sink


def json_to_protobuf(stream: DataFrame, publish: TopicWriter, rejects_path: str):
    """Validate each JSON message and publish accepted readings as Base64 proto3 text.

    Returns the stream writer; start it with :func:`aqueduct.streaming.runner.run_stream`.
    """
    return route_batches(stream, json_to_protobuf_sink(publish, rejects_path))


def _decoded_batch(batch: DataFrame) -> DataFrame:
    return decode_proto_messages(batch).persist()


def protobuf_history_sink(root: str, rejects_path: str) -> BatchSink:
    """The micro-batch sink of :func:`protobuf_to_history`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded_batch(batch)
        try:
            readings = decoded.where("accepted").select(*METRIC_FIELDS)
            write_history_by_key(readings, batch_id, "metricName", root, METRIC_FOLDER)
            _write_rejects(decoded.where(~F.col("accepted")), batch_id, rejects_path)
        finally:
            decoded.unpersist()
    return sink


def protobuf_to_history(stream: DataFrame, root: str, rejects_path: str):
    """Decode each message and append accepted readings to one headerless CSV folder per
    metric name under ``root`` (``metric=<escaped name>/batch_id=<n>/``). Spark escapes the
    folder names, so a name such as '../x' stays under ``root``; a replayed batch replaces its
    own folders."""
    return route_batches(stream, protobuf_history_sink(root, rejects_path))


def protobuf_latest_sink(root: str, rejects_path: str) -> BatchSink:
    """The micro-batch sink of :func:`protobuf_to_latest`."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded_batch(batch)
        try:
            readings = decoded.where("accepted").select(*METRIC_FIELDS)
            write_latest_by_key(readings, "metricName", root, METRIC_FOLDER, one_file_per_key=False)
            _write_rejects(decoded.where(~F.col("accepted")), batch_id, rejects_path)
        finally:
            decoded.unpersist()
    return sink


def protobuf_to_latest(stream: DataFrame, root: str, rejects_path: str):
    """Decode each message and keep, per metric name, one headerless CSV folder holding that
    name's latest micro-batch: a batch replaces the folders of the names it holds and leaves
    the others. Each task writes its own file into a name's folder, so that a name with most
    of the readings isn't left to one task."""
    return route_batches(stream, protobuf_latest_sink(root, rejects_path))
