"""The streaming jobs over a folder of tables, each run as a bounded stream to completion.

Topic tables are read with Kafka's source columns as file streams (each Parquet file is new
data); with a Kafka connector on the classpath, :func:`aqueduct.sources.topics.read_topic` and
:func:`aqueduct.streaming.transcode.kafka_topic_writer` take their place. Each job keeps its outputs,
rejects and checkpoints in ``folder``. A later run on the same folder resumes where the earlier one
stopped and returns the result over all input so far; without a folder, a job starts anew in one of
its own under the shared checkpoint folder. Input is taken in micro-batches of FILES_PER_BATCH files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.plans import shop
from aqueduct.plans.logs import LOG_TIME_SQL, SESSIONS_SQL
from aqueduct.plans.metrics import (ACCEPTED_JSON_SQL, ISO_TIME_SQL, JSON_FIELDS_SQL, file_average,
                                    read_landed_records)
from aqueduct.schemas import METRIC_FIELDS, USER_LOG
from aqueduct.session import job_folder
from aqueduct.sources.files import stream_parquet
from aqueduct.sources.topics import read_topic_table, stream_topic_table
from aqueduct.streaming import aggregates as agg
from aqueduct.streaming.runner import path_exists, run_to_completion
from aqueduct.streaming.transcode import (json_to_protobuf, protobuf_to_history,
                                          protobuf_to_latest, topic_folder_writer)

PROTO_TOPIC = "metrics-protobuf"
#: Bounds what a micro-batch holds when a backlog is read; all input is still processed.
FILES_PER_BATCH = 64


@dataclass
class Folders:
    """Where one streaming job keeps its output, rejects and checkpoints."""
    root: str

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, stage: str = "main") -> str:
        return f"{self.root}/checkpoints/{stage}"


def read_topic_text(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a stand-in topic folder as text."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], "value string")
    return read_topic_table(spark, path).select(F.col("value").cast("string").alias("value"))


def read_metric_folders(spark: SparkSession, root: str) -> DataFrame:
    """All per-metric CSV folders under ``root`` read back with the five declared columns."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], "metricName string, value double, timestamp string, "
                                         "host string, region string")
    return read_landed_records(spark, root).select(*METRIC_FIELDS)


# ---- transcoding ----------------------------------------------------------------------------

def transcode_json_topic(spark: SparkSession, source: str, folders: Folders,
                         max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Run the JSON-to-protobuf stage over a stand-in topic; returns the output topic folder."""
    stream = stream_topic_table(spark, source, max_files_per_trigger)
    writer = json_to_protobuf(stream, topic_folder_writer(folders.output, PROTO_TOPIC),
                              folders.rejects)
    run_to_completion(writer, folders.checkpoint("json_to_protobuf"))
    return folders.output


def land_protobuf_topic(spark: SparkSession, source: str, folders: Folders, latest: bool = False,
                        max_files_per_trigger: int = FILES_PER_BATCH) -> str:
    """Run the protobuf-to-files stage; returns the root of the per-metric folders."""
    stream = stream_topic_table(spark, source, max_files_per_trigger)
    build = protobuf_to_latest if latest else protobuf_to_history
    run_to_completion(build(stream, folders.output, folders.rejects),
                      folders.checkpoint("latest" if latest else "history"))
    return folders.output


def run_json_to_protobuf(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folders = Folders(folder or job_folder(spark, "metrics_json_to_protobuf"))
    out = transcode_json_topic(spark, tables.table_path(root, tables.METRIC_JSON_TOPIC), folders)
    return read_topic_text(spark, out)


def run_protobuf_to_history(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folders = Folders(folder or job_folder(spark, "metrics_protobuf_history"))
    out = land_protobuf_topic(spark, tables.table_path(root, tables.METRIC_PROTO_TOPIC), folders)
    return read_metric_folders(spark, out)


def run_protobuf_to_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    folders = Folders(folder or job_folder(spark, "metrics_protobuf_latest"))
    out = land_protobuf_topic(spark, tables.table_path(root, tables.METRIC_PROTO_TOPIC), folders,
                              latest=True)
    return read_metric_folders(spark, out)


def run_end_to_end_average(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """JSON topic to protobuf topic to per-metric history folders to the average per metric,
    written as a headerless CSV folder."""
    base = folder or job_folder(spark, "metrics_end_to_end")
    stage1, stage2 = Folders(f"{base}/transcode"), Folders(f"{base}/land")
    topic = transcode_json_topic(spark, tables.table_path(root, tables.METRIC_JSON_TOPIC), stage1)
    if not path_exists(spark, topic):
        return spark.createDataFrame([], "metricName string, avg_value double")
    history = land_protobuf_topic(spark, topic, stage2)
    return file_average(read_metric_folders(spark, history), f"{base}/average")


# ---- windowed aggregates --------------------------------------------------------------------

def _run_partials(spark: SparkSession, stream: DataFrame, partials, name: str,
                  folder: str | None) -> str:
    folders = Folders(folder or job_folder(spark, name))
    run_to_completion(agg.partials_stream(stream, partials, folders.output), folders.checkpoint())
    return folders.output


def _json_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_topic_table(spark, tables.table_path(root, tables.METRIC_JSON_TOPIC), FILES_PER_BATCH)


def _log_stream(spark: SparkSession, root: str) -> DataFrame:
    return stream_parquet(spark, tables.table_path(root, tables.USER_LOGS), USER_LOG, FILES_PER_BATCH)


def run_minute_avg_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Readings and mean value per metric and event-time minute, from the JSON topic stream."""
    out = _run_partials(spark, _json_stream(spark, root), agg.minute_avg_partials,
                        "metrics_minute_avg", folder)
    return agg.minute_avg_result(agg.read_partials(spark, out, agg.MINUTE_PARTIALS))


def run_sliding_host_avg_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Readings and mean value per host and metric over five-minute windows sliding by one
    minute, from the JSON topic stream."""
    out = _run_partials(spark, _json_stream(spark, root), agg.sliding_host_avg_partials,
                        "metrics_sliding_host_avg", folder)
    return agg.sliding_host_avg_result(agg.read_partials(spark, out, agg.SLIDING_PARTIALS))


def run_distinct_hosts_approx_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Estimated distinct hosts per region and event-time hour, from the JSON topic stream."""
    out = _run_partials(spark, _json_stream(spark, root), agg.distinct_hosts_partials,
                        "metrics_distinct_hosts", folder)
    return agg.distinct_hosts_result(agg.read_partials(spark, out, agg.HOST_PARTIALS))


def run_hourly_action_counts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Rows per normalized action and UTC hour, from the activity log read as a stream."""
    out = _run_partials(spark, _log_stream(spark, root), agg.hourly_action_partials,
                        "logs_hourly_actions", folder)
    return agg.hourly_action_result(agg.read_partials(spark, out, agg.HOURLY_PARTIALS))


def run_sessions_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Sessions of 30 idle minutes per user, from the activity log read as a stream."""
    folders = Folders(folder or job_folder(spark, "logs_sessions_stream"))
    run_to_completion(agg.sessions_stream(_log_stream(spark, root), folders.output),
                      folders.checkpoint())
    return agg.sessions_result(spark, folders.output)


def run_abandoned_carts_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Items put in the cart and not bought within 24 hours, from the shop's log read as a stream.

    Each batch keeps its carts and purchases. What was abandoned follows from all of them, so a purchase
    that arrives late still takes its cart off the list.
    """
    stream = stream_parquet(spark, tables.table_path(root, tables.SHOP_LOGS), USER_LOG, FILES_PER_BATCH)
    out = _run_partials(spark, stream, shop.cart_events, "logs_abandoned_carts", folder)
    return shop.abandoned_carts(agg.read_partials(spark, out, agg.CART_EVENTS))


# ---- reference SQL (DuckDB) over views named after the tables --------------------------------

_TIMED_JSON = f"""
with r as (select offset_time, {JSON_FIELDS_SQL} from {ACCEPTED_JSON_SQL}),
t as (select *, {ISO_TIME_SQL} as et from r)"""
MINUTE_AVG_STREAM_SQL = f"""{_TIMED_JSON}
select date_trunc('minute', et) as window_start, metricName, count(*) as readings,
       avg(value) as avg_value
from t where et is not null group by 1, 2"""
SLIDING_HOST_AVG_STREAM_SQL = f"""{_TIMED_JSON},
w as (select *, unnest(range(5)) as k from t where et is not null)
select date_trunc('minute', et) - to_minutes(k) as window_start, host, metricName,
       count(*) as readings, avg(value) as avg_value
from w group by 1, 2, 3"""
END_TO_END_AVERAGE_SQL = f"""
select metricName, avg(value) as avg_value
from (select {JSON_FIELDS_SQL} from {ACCEPTED_JSON_SQL}) group by 1"""
HOURLY_ACTION_COUNTS_STREAM_SQL = f"""
select date_trunc('hour', ts) as window_start, a as action, count(*) as count
from (select {LOG_TIME_SQL} as ts, lower(trim(action)) as a from user_logs)
where ts is not null and a is not null group by 1, 2"""
SESSIONS_STREAM_SQL = SESSIONS_SQL
