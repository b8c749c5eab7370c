"""Server metrics: readings carried as JSON and as Base64 proto3 messages through two topics,
landed as headerless per-metric CSV files, then summarized.

A JSON message is accepted when it is one object holding metricName, timestamp, host and region
as strings and value as a number (see :mod:`aqueduct.functions.json`). A protobuf message is
accepted when its payload is strict Base64 of bytes that parse as the reading message (see
:mod:`aqueduct.functions.protobuf`). Rejected messages are kept apart with their partition,
offset and payload. Event time is the reading's 'yyyy-MM-ddTHH:mm:ss.SSSZ' text, parsed as UTC.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.functions.columns import iso_utc_time, payload_text
from aqueduct.functions.json import rows_to_json, with_metric_json
from aqueduct.functions.protobuf import base64_text, decode_metric_base64, encode_metric
from aqueduct.operators.quantiles import grouped_quantiles
from aqueduct.schemas import METRIC_BOUNDS, METRIC_FIELDS, METRIC_RECORD, TOPIC_RECORD
from aqueduct.session import job_folder
from aqueduct.sinks.files import read_split, write_csv, write_split
from aqueduct.sinks.keyed import write_latest_by_key
from aqueduct.sinks.topics import write_topic_table
from aqueduct.sources.files import read_csv_headerless


def load_records(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, tables.METRIC_RECORDS)


def load_json_topic(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD).parquet(
        tables.table_path(root, tables.METRIC_JSON_TOPIC))


def load_proto_topic(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TOPIC_RECORD).parquet(
        tables.table_path(root, tables.METRIC_PROTO_TOPIC))


# ---- parsing and encoding ----------------------------------------------------------------------

_READING_OUT = ["partition", "offset", *METRIC_FIELDS]


def parse_json_messages(topic: DataFrame) -> DataFrame:
    """Every message with ``accepted``, its five typed fields (null when rejected) and payload."""
    return with_metric_json(topic, "value", [
        "partition", "offset", F.col("timestamp").alias("offset_time"),
        payload_text("value").alias("payload")])


def flatten_json_strict(topic: DataFrame) -> DataFrame:
    """The five typed fields of every message; the query fails on the first rejected message,
    naming its partition and offset. For pipelines that must stop on bad input."""
    parsed = parse_json_messages(topic)
    failure = F.raise_error(F.concat(F.lit("rejected metric message at partition "),
                                     F.col("partition").cast("string"), F.lit(", offset "),
                                     F.col("offset").cast("string")))
    checked = parsed.withColumn("_ok", F.when(F.col("accepted"), F.lit(True)).otherwise(failure))
    return checked.where(F.col("_ok")).select(*METRIC_FIELDS)


def accepted_json_readings(topic: DataFrame) -> DataFrame:
    """Accepted JSON readings with partition, offset and the topic timestamp ``offset_time``."""
    return (parse_json_messages(topic).where("accepted")
            .select("partition", "offset", "offset_time", *METRIC_FIELDS))


def decode_proto_messages(topic: DataFrame) -> DataFrame:
    """Every message with ``accepted``, the five decoded fields (null when rejected) and payload."""
    decoded = topic.select("partition", "offset", "timestamp", "value",
                           decode_metric_base64(F.col("value")).alias("_r"))
    return decoded.select("partition", "offset", F.col("timestamp").alias("offset_time"),
                          payload_text("value").alias("payload"), "_r.*")


@dataclass
class Split:
    accepted: DataFrame
    rejected: DataFrame


def split_messages(classified: DataFrame, folder: str) -> Split:
    """Write accepted and rejected messages apart in one pass; rejects keep partition, offset
    and payload."""
    spark = classified.sparkSession
    status = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    rows = classified.withColumn("status", status).drop("accepted")
    write_split(rows, folder)
    return Split(accepted=read_split(spark, folder, "accepted", rows.schema).select(*_READING_OUT),
                 rejected=read_split(spark, folder, "rejected", rows.schema).select(
                     "partition", "offset", "payload"))


def has_all_fields() -> F.Column:
    """True when none of the five reading fields is null."""
    ok = F.lit(True)
    for name in METRIC_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return ok


def encode_records(records: DataFrame) -> DataFrame:
    """Every reading with ``accepted`` (no null field) and ``value``, the Base64 text of its
    proto3 message, null when rejected: proto3 cannot tell null from '' or 0.0."""
    ok = has_all_fields()
    fields = [F.when(ok, F.col(n)) for n in METRIC_FIELDS]
    encoded = F.when(ok, base64_text(encode_metric(*fields)))
    return records.select(*[F.col(n).alias(f"_{n}") for n in METRIC_FIELDS],
                          ok.alias("accepted"), encoded.alias("value"))


# ---- summaries over landed readings -----------------------------------------------------------

def host_region_summary(records: DataFrame) -> DataFrame:
    """Count, valued count, mean, min and max of the value per (host, region, metricName)."""
    return records.groupBy("host", "region", "metricName").agg(
        F.count(F.lit(1)).alias("readings"), F.count("value").alias("valued"),
        F.avg("value").alias("avg_value"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"))


def response_time_quantiles_approx(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95 and p99 of response_time_ms per region."""
    rt = records.where(F.col("metricName") == "response_time_ms")
    return grouped_quantiles(rt, ["region"], "value", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                             accuracy)


def invalid_reason(name="metricName", value="value") -> F.Column:
    """'name' for a null or unknown metric, 'missing' for a null value, 'range' outside
    [0, bound), else null."""
    bound = None
    for metric, upper in METRIC_BOUNDS.items():
        bound = (F.when(F.col(name) == metric, F.lit(upper)) if bound is None
                 else bound.when(F.col(name) == metric, F.lit(upper)))
    return (F.when(F.col(name).isNull() | bound.isNull(), "name")
            .when(F.col(value).isNull(), "missing")
            .when((F.col(value) < 0) | (F.col(value) >= bound), "range"))


def invalid_readings(records: DataFrame, folder: str) -> Split:
    """Write valid and invalid readings apart in one pass; invalid ones carry ``reason``."""
    spark = records.sparkSession
    classified = records.withColumn("reason", invalid_reason())
    status = F.when(F.col("reason").isNull(), "valid").otherwise("invalid")
    rows = classified.withColumn("status", status)
    write_split(rows, folder)
    return Split(accepted=read_split(spark, folder, "valid", rows.schema).drop("reason"),
                 rejected=read_split(spark, folder, "invalid", rows.schema))


def latest_per_host(records: DataFrame) -> DataFrame:
    """The latest reading of each (host, metricName) by event time; among readings at that
    time, the greatest value (nulls last), then the smallest region.

    One aggregation of the minimum of a struct ordered as the tie-break requires.
    """
    timed = (records.withColumn("_et", iso_utc_time("timestamp"))
             .where(F.col("host").isNotNull() & F.col("metricName").isNotNull()
                    & F.col("_et").isNotNull()))
    best = timed.groupBy("host", "metricName").agg(F.min(F.struct(
        (-F.unix_micros("_et")).alias("t"), F.col("value").isNull().alias("nv"),
        (-F.col("value")).alias("v"), F.col("region").alias("r"))).alias("m"))
    return best.select("host", "metricName", F.timestamp_micros(-F.col("m.t")).alias("event_time"),
                       (-F.col("m.v")).alias("value"), F.col("m.r").alias("region"))


def redelivery_dedup(topic: DataFrame) -> DataFrame:
    """One row per distinct accepted reading, with its delivery count and first topic time."""
    return (accepted_json_readings(topic).groupBy(*METRIC_FIELDS)
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("offset_time").alias("first_offset_time")))


def ingest_lag_by_partition(topic: DataFrame, late_seconds: float = 300.0) -> DataFrame:
    """Per topic partition: accepted records with an event time, mean and maximum lag of the
    topic time behind event time (seconds), and records more than ``late_seconds`` late."""
    readings = accepted_json_readings(topic).withColumn("_et", iso_utc_time("timestamp"))
    lag = (F.unix_micros("offset_time") - F.unix_micros("_et")) / F.lit(1e6)
    timed = readings.where(F.col("_et").isNotNull()).withColumn("lag", lag)
    return timed.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.avg("lag").alias("avg_lag_s"),
        F.max("lag").alias("max_lag_s"), F.count(F.when(F.col("lag") > late_seconds, 1))
        .alias("late_records"))


def outlier_readings(records: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` sample standard deviations from their (host, metric)
    mean, with the mean, deviation and z-score.

    The statistics are one row per (host, metric); Spark measures that table at run time and
    broadcasts it when small, otherwise joins by shuffle with skewed partitions split, so a host
    sending a large share of readings does not gather in one task.
    """
    valued = records.where(F.col("host").isNotNull() & F.col("metricName").isNotNull()
                           & F.col("value").isNotNull())
    stats = valued.groupBy("host", "metricName").agg(F.avg("value").alias("mean"),
                                                     F.stddev_samp("value").alias("stddev"))
    stats = stats.where(F.col("stddev") > 0)
    joined = valued.join(stats, ["host", "metricName"])
    z = (F.col("value") - F.col("mean")) / F.col("stddev")
    return (joined.where(F.abs(F.col("value") - F.col("mean")) > threshold * F.col("stddev"))
            .select("host", "metricName", "timestamp", "value", "mean", "stddev", z.alias("z")))


def anomaly_scores(records: DataFrame, history_fraction: float = 0.8) -> DataFrame:
    """Learn each (host, metric)'s normal range from its earlier readings and score the later
    ones by robust z-score: distance from the history median in units of its scaled median
    absolute deviation.

    History is the readings before the ``history_fraction`` quantile of event time (one global
    approximate quantile); both statistics come from mergeable quantile sketches. A reading whose
    host has no history of the metric is held against the metric's readings of all hosts, with half
    their quartile range as deviation, and has a history_n of 0.
    """
    timed = (records.withColumn("event_time", iso_utc_time("timestamp"))
             .where(F.col("host").isNotNull() & F.col("metricName").isNotNull()
                    & F.col("value").isNotNull() & F.col("event_time").isNotNull())
             .withColumn("_us", F.unix_micros("event_time")))
    cut = timed.agg(F.percentile_approx("_us", history_fraction)).first()[0]
    marked = timed.withColumn("cut", F.lit(cut))
    history = marked.where(F.col("_us") < F.col("cut"))
    medians = history.groupBy("host", "metricName").agg(
        F.percentile_approx("value", 0.5).alias("median"), F.count(F.lit(1)).alias("history_n"))
    spread = (history.join(medians, ["host", "metricName"])
              .groupBy("host", "metricName")
              .agg(F.percentile_approx(F.abs(F.col("value") - F.col("median")), 0.5)
                   .alias("mad")))
    model = medians.join(spread, ["host", "metricName"])
    # For a host without history, the range of its metric over all hosts: one row for each metric.
    overall = timed.groupBy("metricName").agg(F.percentile_approx("value", 0.5).alias("all_median"),
                                              F.percentile_approx("value", [0.25, 0.75]).alias("all_quartiles"))
    fresh = (marked.where(F.col("_us") >= F.col("cut")).join(model, ["host", "metricName"], "left")
             .join(overall, "metricName")
             .withColumn("mad", F.coalesce("mad", (F.col("all_quartiles")[1] - F.col("all_quartiles")[0]) / 2))
             .withColumn("median", F.coalesce("median", "all_median"))
             .withColumn("history_n", F.coalesce("history_n", F.lit(0))))
    scale = F.greatest(F.col("mad") * 1.4826, F.lit(1e-9))
    score = F.abs(F.col("value") - F.col("median")) / scale
    return fresh.select("host", "metricName", "timestamp", "event_time", "value", "median", "mad",
                        "history_n", score.alias("anomaly_score"),
                        (score > 3.5).alias("anomalous"))


def error_rate_bursts(records: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Runs of consecutive UTC minutes in which a host's mean error_rate_percentage exceeds
    ``threshold``: host, burst_start, burst_end (start of the last minute), minutes and the
    peak minute mean.

    Readings are first reduced to one row per (host, minute); runs are then numbered over
    those rows (minute index minus its rank), so a window partition holds at most one row per
    minute of one host, however many readings the host sends.
    """
    rates = (records.where((F.col("metricName") == "error_rate_percentage")
                           & F.col("host").isNotNull() & F.col("value").isNotNull())
             .withColumn("_et", iso_utc_time("timestamp")).where(F.col("_et").isNotNull()))
    minutes = (rates.groupBy("host", F.floor(F.unix_seconds("_et") / 60).alias("_m"))
               .agg(F.avg("value").alias("_rate"))
               .where(F.col("_rate") > threshold))
    order = Window.partitionBy("host").orderBy("_m")
    runs = minutes.withColumn("_run", F.col("_m") - F.row_number().over(order))
    bursts = runs.groupBy("host", "_run").agg(F.min("_m").alias("_first"),
                                              F.max("_m").alias("_last"),
                                              F.count(F.lit(1)).alias("minutes"),
                                              F.max("_rate").alias("peak_error_rate"))
    return bursts.select("host", F.timestamp_seconds(F.col("_first") * 60).alias("burst_start"),
                         F.timestamp_seconds(F.col("_last") * 60).alias("burst_end"),
                         "minutes", "peak_error_rate")


def file_average(records: DataFrame, path: str) -> DataFrame:
    """Mean value per metricName, written as a headerless CSV folder replacing the previous
    one, and read back from it."""
    averages = records.groupBy("metricName").agg(F.avg("value").alias("avg_value"))
    write_csv(averages, path, header=False, mode="overwrite")
    return read_csv_headerless(records.sparkSession, path,
                               "metricName string, avg_value double")


def single_metric_average(spark: SparkSession, landed: str, path: str,
                          metric: str = "cpu_usage_percentage") -> DataFrame:
    """Mean value of one metric, written and read back like :func:`file_average`; no row when it
    has no readings.

    ``landed`` holds one folder per metric name, and only that of ``metric`` is read. An empty name
    shares the folder of null names, so the files' own name is compared too.
    """
    readings = read_csv_headerless(spark, landed, "metricName string, value double, timestamp string, "
                                                  "host string, region string, metric string")
    named = F.col("metric") == metric if metric else F.col("metric").isNull()
    return file_average(readings.where(named & (F.col("metricName") == metric)), path)


def host_silences(records: DataFrame, limit_hours: int = 24) -> DataFrame:
    """Times between two successive readings of a host that lie more than ``limit_hours`` apart,
    and the last reading of each host that has been silent for longer than that, measured from the
    latest reading of all; ``silent_until`` is null there.

    Two readings in one interval of the limit's length can't be that far apart, so only the first
    and last time of each interval are put in order.
    """
    limit = limit_hours * 3_600_000_000
    times = (records.where(F.col("host").isNotNull())
             .select("host", F.unix_micros(iso_utc_time("timestamp")).alias("_t"))
             .where(F.col("_t").isNotNull()))
    newest = times.agg(F.max("_t")).first()[0]
    spans = (times.groupBy("host", F.floor(F.col("_t") / limit).alias("_b"))
             .agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi")))
    following = F.lead("_lo").over(Window.partitionBy("host").orderBy("_b"))
    silent = (spans.withColumn("_next", following)
              .where(F.coalesce("_next", F.lit(newest).cast("long")) - F.col("_hi") > limit))
    return silent.select("host", F.timestamp_micros("_hi").alias("silent_from"),
                         F.timestamp_micros("_next").alias("silent_until"))


def topic_offset_gaps(topics: DataFrame) -> DataFrame:
    """Per topic and partition, the first and last offset, the records, the offsets between them
    that no record has, and the unbroken runs of such offsets.

    Each record marks its own offset and the next one. An offset with a record that no record
    before it marked starts a run, so runs are counted without ordering a partition in one task.
    """
    marks = topics.select("topic", "partition", F.explode(F.array(
        F.struct(F.col("offset").alias("at"), F.lit(1).alias("here")),
        F.struct((F.col("offset") + 1).alias("at"), F.lit(0).alias("here")))).alias("mark"))
    offsets = (marks.select("topic", "partition", "mark.*").groupBy("topic", "partition", "at")
               .agg(F.sum("here").alias("records"), F.min("here").alias("starts"))
               .where(F.col("records") > 0))
    return offsets.groupBy("topic", "partition").agg(
        F.min("at").alias("first_offset"), F.max("at").alias("last_offset"),
        F.sum("records").alias("records"),
        (F.max("at") - F.min("at") + 1 - F.count(F.lit(1))).alias("missing"),
        (F.sum("starts") - 1).alias("gaps"))


def metric_correlations(records: DataFrame) -> DataFrame:
    """For each pair of metrics, the correlation of their hourly means over hosts, and how many hours it rests on.

    Readings are reduced to one mean per host, hour and metric before metrics meet. The correlation is null
    with fewer than two points, or when a metric has the same mean in all of them.
    """
    hour = F.floor(F.unix_seconds(iso_utc_time("timestamp")) / 3600).alias("hour")
    means = (records.where(F.col("host").isNotNull() & F.col("metricName").isNotNull() & F.col("value").isNotNull())
             .select("host", hour, "metricName", "value").where(F.col("hour").isNotNull())
             .groupBy("host", "hour", "metricName").agg(F.avg("value").alias("mean")))
    a, b = (means.select("host", "hour", F.col("metricName").alias(f"metric_{s}"), F.col("mean").alias(s)) for s in "ab")
    pairs = a.join(b, ["host", "hour"]).where("metric_a < metric_b").groupBy("metric_a", "metric_b")
    varied = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    return pairs.agg(F.count("*").alias("points"), F.when(varied, F.corr("a", "b")).alias("correlation"))


def read_landed_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed headerless metric CSV files, bound to the five declared columns."""
    return read_csv_headerless(spark, path, METRIC_RECORD)


def publish_json(records: DataFrame, topic_folder: str, topic: str = "metric-records") -> None:
    """Publish every reading as one compact JSON object per message, without keys, to a topic
    stand-in folder; :func:`aqueduct.sinks.topics.write_topic` does the same to Kafka."""
    write_topic_table(rows_to_json(records), topic_folder, topic)


# ---- jobs over a folder of tables -----------------------------------------------------------

def run_parse_json_records(spark: SparkSession, root: str) -> DataFrame:
    """Accepted JSON readings with partition and offset; rejects are written apart."""
    folder = job_folder(spark, "metric_json_parse")
    return split_messages(parse_json_messages(load_json_topic(spark, root)), folder).accepted


def run_decode_protobuf_records(spark: SparkSession, root: str) -> DataFrame:
    """Decoded protobuf readings with partition and offset; rejects are written apart."""
    folder = job_folder(spark, "metric_proto_decode")
    return split_messages(decode_proto_messages(load_proto_topic(spark, root)), folder).accepted


def run_encode_protobuf_records(spark: SparkSession, root: str) -> DataFrame:
    """Encode landed readings; rejects are written apart. Returns the accepted payloads."""
    folder = job_folder(spark, "metric_encode")
    encoded = encode_records(load_records(spark, root))
    status = F.when(F.col("accepted"), "accepted").otherwise("rejected")
    rows = encoded.withColumn("status", status).drop("accepted")
    write_split(rows, folder)
    return read_split(spark, folder, "accepted", rows.schema).select("value")


def run_host_region_summary(spark: SparkSession, root: str) -> DataFrame:
    return host_region_summary(load_records(spark, root))


def run_response_time_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return response_time_quantiles_approx(load_records(spark, root))


def run_invalid_readings(spark: SparkSession, root: str) -> DataFrame:
    folder = job_folder(spark, "metric_validity")
    return invalid_readings(load_records(spark, root), folder).rejected


def run_latest_per_host(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_host(load_records(spark, root))


def run_redelivery_dedup(spark: SparkSession, root: str) -> DataFrame:
    return redelivery_dedup(load_json_topic(spark, root))


def run_ingest_lag_by_partition(spark: SparkSession, root: str) -> DataFrame:
    return ingest_lag_by_partition(load_json_topic(spark, root))


def run_outlier_readings(spark: SparkSession, root: str) -> DataFrame:
    return outlier_readings(load_records(spark, root))


def run_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return anomaly_scores(load_records(spark, root))


def run_error_rate_bursts(spark: SparkSession, root: str) -> DataFrame:
    return error_rate_bursts(load_records(spark, root))


def run_file_average(spark: SparkSession, root: str) -> DataFrame:
    path = f"{job_folder(spark, 'metric_average')}/average"
    return file_average(load_records(spark, root), path)


def run_single_metric_average(spark: SparkSession, root: str) -> DataFrame:
    """Land all readings in one folder per metric, then average CPU usage from its folder."""
    folder = job_folder(spark, "single_metric_average")
    write_latest_by_key(load_records(spark, root), "metricName", f"{folder}/landed", one_file_per_key=False)
    return single_metric_average(spark, f"{folder}/landed", f"{folder}/average")


def run_host_silences(spark: SparkSession, root: str) -> DataFrame:
    return host_silences(load_records(spark, root))


def run_metric_correlations(spark: SparkSession, root: str) -> DataFrame:
    return metric_correlations(load_records(spark, root))


def run_topic_offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    return topic_offset_gaps(load_json_topic(spark, root).union(load_proto_topic(spark, root)))


def run_publish_json(spark: SparkSession, root: str) -> DataFrame:
    """Publish landed readings to a new stand-in topic; returns the messages' text."""
    folder = f"{job_folder(spark, 'metric_publish')}/topic"
    publish_json(load_records(spark, root), folder)
    return spark.read.parquet(folder).select(F.col("value").cast("string").alias("value"))


# ---- reference SQL (DuckDB) over views named after the tables --------------------------------

ACCEPTED_JSON_SQL = """
(select "partition", "offset", timestamp as offset_time, j from
   (select "partition", "offset", timestamp, cast(decode(value) as json) as j
    from metric_json_topic where value is not null and json_valid(decode(value)))
 where json_type(j) = 'OBJECT'
   and json_type(j, '$.metricName') = 'VARCHAR' and json_type(j, '$.timestamp') = 'VARCHAR'
   and json_type(j, '$.host') = 'VARCHAR' and json_type(j, '$.region') = 'VARCHAR'
   and json_type(j, '$.value') in ('BIGINT', 'UBIGINT', 'DOUBLE'))"""
JSON_FIELDS_SQL = ("j->>'$.metricName' as metricName, cast(j->>'$.value' as double) as value, "
                "j->>'$.timestamp' as timestamp, j->>'$.host' as host, j->>'$.region' as region")
# The parsed UTC event time, as in aqueduct.functions.columns.iso_utc_time.
ISO_TIME_SQL = (
    "case when regexp_full_match(timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z') "
    "then try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') as timestamp) end")

PARSE_JSON_RECORDS_SQL = f'select "partition", "offset", {JSON_FIELDS_SQL} from {ACCEPTED_JSON_SQL}'
HOST_REGION_SUMMARY_SQL = """
select host, region, metricName, count(*) as readings, count(value) as valued,
       avg(value) as avg_value, min(value) as min_value, max(value) as max_value
from metric_records group by 1, 2, 3"""
INVALID_READINGS_SQL = """
select * from (
  select metricName, value, timestamp, host, region,
         case when metricName is null or bound is null then 'name'
              when value is null then 'missing'
              when value < 0 or value >= bound then 'range' end as reason
  from (select *, case metricName """ + " ".join(
    f"when '{m}' then {b}" for m, b in METRIC_BOUNDS.items()) + """ end as bound
        from metric_records))
where reason is not null"""
LATEST_PER_HOST_SQL = f"""
select host, metricName, et as event_time, value, region from (
  select *, row_number() over (partition by host, metricName
                               order by et desc, value desc nulls last, region nulls first) as rn
  from (select *, {ISO_TIME_SQL} as et from metric_records
        where host is not null and metricName is not null))
where et is not null and rn = 1"""
REDELIVERY_DEDUP_SQL = f"""
select metricName, value, timestamp, host, region, count(*) as deliveries,
       min(offset_time) as first_offset_time
from (select offset_time, {JSON_FIELDS_SQL} from {ACCEPTED_JSON_SQL}) group by 1, 2, 3, 4, 5"""
INGEST_LAG_BY_PARTITION_SQL = f"""
select "partition", count(*) as records, avg(lag) as avg_lag_s, max(lag) as max_lag_s,
       count(*) filter (where lag > 300) as late_records
from (select "partition",
             (epoch_us(offset_time) - epoch_us({ISO_TIME_SQL})) / 1e6 as lag
      from (select "partition", offset_time, {JSON_FIELDS_SQL} from {ACCEPTED_JSON_SQL}))
where lag is not null group by 1"""
OUTLIER_READINGS_SQL = """
with t as (select * from metric_records
           where host is not null and metricName is not null and value is not null),
s as (select host, metricName, avg(value) as mean, stddev_samp(value) as sd from t group by 1, 2)
select t.host, t.metricName, t.timestamp, t.value, s.mean, s.sd as stddev,
       (t.value - s.mean) / s.sd as z
from t join s using (host, metricName)
where s.sd > 0 and abs(t.value - s.mean) > 3 * s.sd"""
FILE_AVERAGE_SQL = "select metricName, avg(value) as avg_value from metric_records group by 1"
SINGLE_METRIC_AVERAGE_SQL = """
select metricName, avg(value) as avg_value from metric_records
where metricName = 'cpu_usage_percentage' group by 1"""
HOST_SILENCES_SQL = f"""
with t as (select host, {ISO_TIME_SQL} as et from metric_records where host is not null),
n as (select host, et, lead(et) over (partition by host order by et) as next,
             max(et) over () as newest from t where et is not null)
select host, et as silent_from, next as silent_until from n
where coalesce(next, newest) - et > interval 24 hours"""
TOPIC_OFFSET_GAPS_SQL = """
with r as (select topic, "partition", "offset" from metric_json_topic
           union all select topic, "partition", "offset" from metric_proto_topic),
n as (select *, "offset" - lag("offset") over (partition by topic, "partition" order by "offset") - 1
             as lost from r)
select topic, "partition", min("offset") as first_offset, max("offset") as last_offset,
       count(*) as records, coalesce(sum(greatest(lost, 0)), 0) as missing,
       count(*) filter (where lost > 0) as gaps
from n group by 1, 2"""
ERROR_RATE_BURSTS_SQL = f"""
with m as (
  select host, floor(epoch(et) / 60) as m, avg(value) as rate
  from (select host, value, {ISO_TIME_SQL} as et from metric_records
        where metricName = 'error_rate_percentage' and host is not null and value is not null)
  where et is not null group by 1, 2 having avg(value) > 50),
r as (select *, m - row_number() over (partition by host order by m) as run from m)
select host, to_timestamp(min(m) * 60) as burst_start, to_timestamp(max(m) * 60) as burst_end,
       count(*) as minutes, max(rate) as peak_error_rate
from r group by host, run"""
METRIC_CORRELATIONS_SQL = f"""
with m as (select host, date_trunc('hour', et) as hour, metricName, avg(value) as mean
           from (select *, {ISO_TIME_SQL} as et from metric_records)
           where host is not null and metricName is not null and value is not null and et is not null group by all)
select a.metricName as metric_a, b.metricName as metric_b, count(*) as points,
       case when min(a.mean) < max(a.mean) and min(b.mean) < max(b.mean) then corr(a.mean, b.mean) end as correlation
from m a join m b on a.host = b.host and a.hour = b.hour and a.metricName < b.metricName group by 1, 2"""
