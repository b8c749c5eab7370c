"""What else a host reported when it answered slowly or fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.functions.columns import iso_utc_time
from aqueduct.operators.timespans import latest_within
from aqueduct.plans.metrics import ISO_TIME_SQL, load_records
from aqueduct.schemas import METRIC_BOUNDS

RESPONSE = "response_time_ms"
OTHERS = [m for m in METRIC_BOUNDS if m != RESPONSE]


def state_at_response(records: DataFrame, max_age_hours: float = 24, slice_minutes: int = 60) -> DataFrame:
    """Each distinct response time of a host beside its latest earlier or simultaneous reading of every other metric.

    A reading older than ``max_age_hours`` counts as none. One task looks at ``slice_minutes`` of a host's
    readings. Rows without a host, a readable time or a value (null or NaN) are left out.
    """
    rows = records.select("host", F.unix_micros(iso_utc_time("timestamp")).alias("us"), "metricName", "value").where(
        F.col("host").isNotNull() & F.col("us").isNotNull() & F.col("value").isNotNull() & ~F.isnan("value"))
    responses = rows.where(F.col("metricName") == RESPONSE).select("host", "us", F.col("value").alias(RESPONSE)).distinct()
    readings = rows.where(F.col("metricName").isin(RESPONSE, *OTHERS)).select(
        "host", "us", *[F.when(F.col("metricName") == m, F.col("value")).alias(m) for m in OTHERS])
    state = latest_within(readings, "host", "us", OTHERS, int(max_age_hours * 3_600_000_000), slice_minutes * 60_000_000)
    return responses.join(state, ["host", "us"]).select("host", F.timestamp_micros("us").alias("event_time"), RESPONSE, *OTHERS)


def run_state_at_response(spark: SparkSession, root: str) -> DataFrame:
    return state_at_response(load_records(spark, root))


# Reference SQL (DuckDB) over a view named metric_records.
STATE_AT_RESPONSE_SQL = f"""
with m as (select host, {ISO_TIME_SQL} as t, metricName, value from metric_records where host is not null and value is not null and not isnan(value)),
p as (select distinct host, t, value from m where metricName = '{RESPONSE}' and t is not null),
""" + ", ".join(f"{m} as (select host, t, max(value) as value from m where metricName = '{m}' and t is not null group by 1, 2)" for m in OTHERS) + """
select p.host, p.t as event_time, p.value as response_time_ms, """ + ", ".join(
    f"case when p.t - {m}.t <= interval 24 hour then {m}.value end as {m}" for m in OTHERS) + " from p " + " ".join(
    f"asof left join {m} on p.host = {m}.host and p.t >= {m}.t" for m in OTHERS)
