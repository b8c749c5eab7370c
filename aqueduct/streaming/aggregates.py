"""Event-time aggregates over streams that count every record, however late.

A watermark would bound the state of a windowed aggregation but drop records arriving after
it; keeping every window open instead lets state grow without bound. These jobs do neither:
each micro-batch reduces its own records to mergeable partial aggregates per key (counts, sums,
HyperLogLog sketches, session buckets) and writes them under its batch id. The current result
is the merge of all partials, a batch aggregation that Spark runs in parallel; it equals the
same aggregate over the whole input, and a replayed batch replaces its own partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqueduct.functions.columns import iso_utc_time, log_time, normalized_action, truncate_time
from aqueduct.operators.sessions import (bucket_summaries, merge_bucket_summaries, merge_buckets,
                                         session_rows, sessions_from_buckets)
from aqueduct.plans.metrics import accepted_json_readings
from aqueduct.streaming.runner import path_exists, read_batches, route_batches, write_batch

# lgConfigK of the host sketches: 2^14 buckets, about 0.8% relative standard error.
HOST_SKETCH_LG_K = 14


def _timed_readings(batch: DataFrame) -> DataFrame:
    readings = accepted_json_readings(batch).withColumn("event_time", iso_utc_time("timestamp"))
    return readings.where(F.col("event_time").isNotNull())


# ---- per-minute metric means -------------------------------------------------------------------

MINUTE_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("metricName", T.StringType()),
    T.StructField("readings", T.LongType()), T.StructField("value_sum", T.DoubleType()),
])


def minute_avg_partials(batch: DataFrame) -> DataFrame:
    return (_timed_readings(batch)
            .groupBy(truncate_time("event_time", 60).alias("window_start"), "metricName")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("value_sum")))


def minute_avg_result(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("window_start", "metricName").agg(
        F.sum("readings").alias("readings"), F.sum("value_sum").alias("_sum"))
    return merged.select("window_start", "metricName", "readings",
                         (F.col("_sum") / F.col("readings")).alias("avg_value"))


# ---- sliding five-minute means per host ---------------------------------------------------------

SLIDING_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("host", T.StringType()),
    T.StructField("metricName", T.StringType()), T.StructField("readings", T.LongType()),
    T.StructField("value_sum", T.DoubleType()),
])


def sliding_host_avg_partials(batch: DataFrame, length: str = "5 minutes",
                              slide: str = "1 minute") -> DataFrame:
    """Partials per (window, host, metric); ``window`` puts each record in every window
    [s, s + length) with s on a whole ``slide`` that contains it."""
    w = F.window("event_time", length, slide)
    return (_timed_readings(batch).groupBy(w.start.alias("window_start"), "host", "metricName")
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("value").alias("value_sum")))


def sliding_host_avg_result(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("window_start", "host", "metricName").agg(
        F.sum("readings").alias("readings"), F.sum("value_sum").alias("_sum"))
    return merged.select("window_start", "host", "metricName", "readings",
                         (F.col("_sum") / F.col("readings")).alias("avg_value"))


# ---- approximate distinct hosts per region and hour ---------------------------------------------

HOST_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("region", T.StringType()),
    T.StructField("hosts", T.BinaryType()),
])


def distinct_hosts_partials(batch: DataFrame) -> DataFrame:
    return (_timed_readings(batch)
            .groupBy(truncate_time("event_time", 3600).alias("window_start"), "region")
            .agg(F.hll_sketch_agg("host", HOST_SKETCH_LG_K).alias("hosts")))


def distinct_hosts_result(partials: DataFrame) -> DataFrame:
    merged = partials.groupBy("window_start", "region").agg(
        F.hll_union_agg("hosts", True).alias("_sketch"))
    return merged.select("window_start", "region",
                         F.hll_sketch_estimate("_sketch").alias("approx_hosts"))


# ---- hourly action counts of the activity log ---------------------------------------------------

HOURLY_PARTIALS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("action", T.StringType()),
    T.StructField("count", T.LongType()),
])


def hourly_action_partials(batch: DataFrame) -> DataFrame:
    timed = (batch.withColumn("_time", log_time("timestamp"))
             .where(F.col("_time").isNotNull() & F.col("action").isNotNull()))
    return (timed.groupBy(truncate_time("_time", 3600).alias("window_start"),
                          normalized_action("action").alias("action"))
            .agg(F.count(F.lit(1)).alias("count")))


def hourly_action_result(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "action").agg(F.sum("count").alias("count"))


# ---- sessions of the activity log ---------------------------------------------------------------

SESSION_BUCKETS = T.StructType([
    T.StructField("_u", T.StringType()), T.StructField("_b", T.LongType()),
    T.StructField("_lo", T.LongType()), T.StructField("_hi", T.LongType()),
    T.StructField("_n", T.LongType()),
])
SESSION_ITEMS = T.StructType([
    T.StructField("_u", T.StringType()), T.StructField("_b", T.LongType()),
    T.StructField("_i", T.StringType()),
])


# ---- carts and purchases of the shop's log --------------------------------------------------------

CART_EVENTS = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("bought", T.BooleanType()),
])


# ---- streaming writers --------------------------------------------------------------------------

def partials_stream(stream: DataFrame, partials, path: str):
    """A stream writer that stores ``partials(batch)`` of every micro-batch under ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(partials(batch), batch_id, path)
    return route_batches(stream, sink)


COMPACTED_SUFFIX = "_compacted"


def _latest_compaction(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The newest complete compaction of ``path``: (last batch folded in, its folder)."""
    root = path + COMPACTED_SUFFIX
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hadoop_root = jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = []
    for status in fs.listStatus(hadoop_root):
        name = status.getPath().getName()
        if name.startswith("through=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            done.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return max(done) if done else None


def read_partials(spark: SparkSession, path: str, schema: T.StructType,
                  through: int | None = None) -> DataFrame:
    """Partials stored under ``path``: the newest compaction, if any, plus the batches after it
    (up to ``through``, when given)."""
    compaction = _latest_compaction(spark, path)
    if compaction is None:
        return read_batches(spark, path, schema, through=through)
    last, folder = compaction
    folded = spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())
    return folded.unionByName(read_batches(spark, path, schema, after=last, through=through))


def compact_partials(spark: SparkSession, path: str, schema: T.StructType, merge,
                     through: int) -> str:
    """Fold every partial up to batch ``through`` into one new compaction generation.

    ``merge`` re-aggregates partials into partials of the same schema (sums of counts and sums,
    unions of sketches). Readers switch to the generation once it is complete; nothing is
    deleted, so a reader or a stream running meanwhile is never disturbed, and removing folded
    batch folders is left to the storage's retention rules. Keeps the read cost of a
    long-running stream bounded by the batches since the last compaction.
    """
    folder = f"{path}{COMPACTED_SUFFIX}/through={through}"
    merge(read_partials(spark, path, schema, through=through)).select(
        *schema.fieldNames()).write.mode("overwrite").parquet(folder)
    return folder


def merge_minute_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "metricName").agg(
        F.sum("readings").alias("readings"), F.sum("value_sum").alias("value_sum"))


def merge_sliding_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "host", "metricName").agg(
        F.sum("readings").alias("readings"), F.sum("value_sum").alias("value_sum"))


def merge_host_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "region").agg(
        F.hll_union_agg("hosts", True).alias("hosts"))


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("window_start", "action").agg(F.sum("count").alias("count"))


def sessions_stream(stream: DataFrame, path: str, gap_seconds: int = 30 * 60):
    """A stream writer storing each micro-batch's session bucket summaries under ``path``."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = session_rows(batch.withColumn("_time", log_time("timestamp")), "user_id", "_time",
                            "item_id", gap_seconds).persist()
        try:
            buckets, items = bucket_summaries(rows)
            write_batch(buckets, batch_id, f"{path}/buckets")
            write_batch(items, batch_id, f"{path}/items")
        finally:
            rows.unpersist()
    return route_batches(stream, sink)


def sessions_result(spark: SparkSession, path: str, gap_seconds: int = 30 * 60) -> DataFrame:
    """Sessions over everything the stream has stored so far; late rows merge into the
    sessions they belong to."""
    buckets, items = merge_bucket_summaries(
        read_partials(spark, f"{path}/buckets", SESSION_BUCKETS),
        read_partials(spark, f"{path}/items", SESSION_ITEMS))
    return sessions_from_buckets(buckets, items, "user_id", gap_seconds)


def compact_sessions(spark: SparkSession, path: str, through: int) -> None:
    """Fold the session bucket summaries of batches up to ``through`` into one generation."""
    compact_partials(spark, f"{path}/buckets", SESSION_BUCKETS, merge_buckets, through)
    compact_partials(spark, f"{path}/items", SESSION_ITEMS, lambda i: i.distinct(), through)
