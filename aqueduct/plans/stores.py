"""Stores that grow load by load: the activity log by day, and landed metric files by name and day.

Loading the same input again changes neither, so a load that broke off is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.functions.columns import iso_utc_time, log_time, normalized_action, utc_date
from aqueduct.plans.logs import LOG_TIME_SQL, classify_rows, load_logs
from aqueduct.plans.metrics import ISO_TIME_SQL
from aqueduct.schemas import METRIC_FIELDS, METRIC_RECORD
from aqueduct.session import job_folder
from aqueduct.sinks.growing import add_new_rows, in_few_files, read_store
from aqueduct.sources.files import stream_csv_headerless
from aqueduct.streaming.runner import route_batches, run_to_completion, write_batch


def load_daily_store(logs: DataFrame, folder: str) -> DataFrame:
    """Load an activity log into ``folder``/days and return the whole store: day, user_id, time, action, item_id.

    Times are parsed, actions trimmed and in lower case, and each distinct row is held once, under the
    UTC day of its time. Rows without a user, a time or an action go to ``folder``/rejected with the
    reason, as they came and once each.
    """
    rows = classify_rows(logs)
    good = rows.where("reason is null").withColumn("time", log_time("timestamp")).select(
        utc_date("time").alias("day"), "user_id", "time", normalized_action("action").alias("action"), "item_id")
    add_new_rows(good, f"{folder}/days", "day")
    add_new_rows(rows.where("reason is not null"), f"{folder}/rejected", "reason")
    return read_store(logs.sparkSession, f"{folder}/days", good)


def compact_metric_files(spark: SparkSession, landed: str, folder: str) -> DataFrame:
    """Take the headerless CSV files under ``landed`` into ``folder``/store, and return the whole store.

    The store is Parquet by metric name and UTC day, null where the time can't be read. A streaming
    checkpoint in ``folder`` remembers each file taken in, so a later run adds only what has landed since,
    and a run that broke off replaces what it had begun to write. All files of a run make one batch, whose
    number of files depends on its names, days and size, not on how many files there were.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumns({"metric": F.col("metricName"), "day": utc_date(iso_utc_time("timestamp"))})
        write_batch(in_few_files(keyed, ["metric", "day"]), batch_id, f"{folder}/store", partition_by=["metric", "day"])

    run_to_completion(route_batches(stream_csv_headerless(spark, landed, METRIC_RECORD), add), f"{folder}/checkpoint")
    like = spark.createDataFrame([], METRIC_RECORD).withColumn("day", F.lit(None).cast("date"))
    return read_store(spark, f"{folder}/store", like)


def run_load_daily_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return load_daily_store(load_logs(spark, root), folder or job_folder(spark, "log_store"))


# Reference SQL (DuckDB) over views named user_logs and metric_records.
LOAD_DAILY_STORE_SQL = f"""
select distinct ts::date as day, user_id, ts as time, lower(trim(action)) as action, item_id
from (select *, {LOG_TIME_SQL} as ts from user_logs)
where user_id is not null and ts is not null and trim(action) <> ''"""
COMPACT_METRIC_FILES_SQL = f"select {', '.join(METRIC_FIELDS)}, ({ISO_TIME_SQL})::date as day from metric_records"
