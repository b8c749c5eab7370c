import base64
import json

import pyarrow.parquet as pq
import pytest

from aqueduct.functions.protobuf import decode_reading, encode_reading
from aqueduct.plans import metrics
from tests.conftest import data_path
from tests.oracle import assert_same_rows

TABLES = ["metric_json_topic", "metric_proto_topic", "metric_records"]
CASES = [
    (metrics.run_parse_json_records, metrics.PARSE_JSON_RECORDS_SQL),
    (metrics.run_host_region_summary, metrics.HOST_REGION_SUMMARY_SQL),
    (metrics.run_invalid_readings, metrics.INVALID_READINGS_SQL),
    (metrics.run_latest_per_host, metrics.LATEST_PER_HOST_SQL),
    (metrics.run_redelivery_dedup, metrics.REDELIVERY_DEDUP_SQL),
    (metrics.run_ingest_lag_by_partition, metrics.INGEST_LAG_BY_PARTITION_SQL),
    (metrics.run_outlier_readings, metrics.OUTLIER_READINGS_SQL),
    (metrics.run_file_average, metrics.FILE_AVERAGE_SQL),
    (metrics.run_error_rate_bursts, metrics.ERROR_RATE_BURSTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, TABLES)


def _strict_decode(raw):
    """Brute-force acceptance rule for one proto topic payload."""
    if raw is None:
        return None
    try:
        text = raw.decode("ascii")
        data = base64.b64decode(text, validate=True)
    except (UnicodeDecodeError, ValueError):
        return None
    if "\r" in text or "\n" in text or len(text) % 4:
        return None
    return decode_reading(data)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_protobuf_decode_matches_brute_force(spark, folder):
    root = data_path(folder)
    table = pq.read_table(f"{root}/metric_proto_topic.parquet").to_pylist()
    want = sorted((r["partition"], r["offset"], *d) for r in table
                  if (d := _strict_decode(r["value"])) is not None)
    got = sorted(tuple(r) for r in metrics.run_decode_protobuf_records(spark, root).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_protobuf_encode_round_trips(spark, folder):
    root = data_path(folder)
    rows = pq.read_table(f"{root}/metric_records.parquet").to_pylist()
    complete = [r for r in rows if all(v is not None for v in r.values())]
    got = [r.value for r in metrics.run_encode_protobuf_records(spark, root).collect()]
    assert all("\n" not in v and "\r" not in v for v in got)
    decoded = sorted(decode_reading(base64.b64decode(v, validate=True)) for v in got)
    want = sorted((r["metricName"], r["value"], r["timestamp"], r["host"], r["region"])
                  for r in complete)
    assert decoded == want


def test_wire_vectors():
    # Fixed encodings of three readings, including one whose fields are all at their default.
    assert base64.b64encode(encode_reading(
        "cpu_usage_percentage", 42.0, "2024-01-01T00:00:00Z", "server01", "us-east-1")).decode() \
        == ("ChRjcHVfdXNhZ2VfcGVyY2VudGFnZREAAAAAAABFQBoUMjAyNC0wMS0wMVQwMDowMDowMFoiCHNlcnZlcjAx"
            "Kgl1cy1lYXN0LTE=")
    assert base64.b64encode(encode_reading("a", 0.0, "", "h", "")).decode() == "CgFhIgFo"
    assert encode_reading("", 0.0, "", "", "") == b""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_published_json_parses_back_to_rows(spark, folder):
    root = data_path(folder)
    rows = pq.read_table(f"{root}/metric_records.parquet").to_pylist()
    got = [json.loads(r.value) for r in metrics.run_publish_json(spark, root).collect()]
    fields = ["metricName", "value", "timestamp", "host", "region"]
    def key(d):
        return tuple((d.get(f) is None, str(d.get(f))) for f in fields)
    assert sorted(map(key, got)) == sorted(map(key, rows))


def test_error_bursts_join_consecutive_minutes(spark):
    import datetime as dt
    # Made-up readings: minutes 0, 1 and 2 are above the threshold (minute 1 only on average),
    # minute 3 is below, minute 4 is above again; another host has one hot minute.
    rows = [("error_rate_percentage", 80.0, "2024-03-01T00:00:10.000Z", "h1", "r"),
            ("error_rate_percentage", 90.0, "2024-03-01T00:01:05.000Z", "h1", "r"),
            ("error_rate_percentage", 20.0, "2024-03-01T00:01:50.000Z", "h1", "r"),
            ("error_rate_percentage", 60.0, "2024-03-01T00:02:00.000Z", "h1", "r"),
            ("error_rate_percentage", 10.0, "2024-03-01T00:03:00.000Z", "h1", "r"),
            ("error_rate_percentage", 70.0, "2024-03-01T00:04:59.999Z", "h1", "r"),
            ("cpu_usage_percentage", 99.0, "2024-03-01T00:03:00.000Z", "h1", "r"),
            ("error_rate_percentage", 55.0, "2024-03-01T00:03:00.000Z", "h2", "r"),
            ("error_rate_percentage", None, "2024-03-01T00:03:00.000Z", "h2", "r")]
    df = spark.createDataFrame(rows, "metricName string, value double, timestamp string, "
                                     "host string, region string")
    got = sorted(tuple(r) for r in metrics.error_rate_bursts(df).collect())
    t = dt.datetime(2024, 3, 1)
    assert got == [("h1", t, t + dt.timedelta(minutes=2), 3, 80.0),
                   ("h1", t + dt.timedelta(minutes=4), t + dt.timedelta(minutes=4), 1, 70.0),
                   ("h2", t + dt.timedelta(minutes=3), t + dt.timedelta(minutes=3), 1, 55.0)]
