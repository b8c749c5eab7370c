"""Odd payloads, times and values that jobs must tell apart. All inputs are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from aqueduct.functions.columns import iso_utc_time, log_time
from aqueduct.functions.json import with_metric_json
from aqueduct.operators.pagerank import bipartite_pagerank
from aqueduct.plans import air, books, metrics, models
from aqueduct.sinks.files import write_csv
from aqueduct.sources.files import read_csv_headerless
from tests.conftest import data_path

READING = {"metricName": "cpu", "value": 1.5, "timestamp": "2024-01-01T00:00:00.000Z", "host": "h1", "region": "r"}


def test_json_must_be_one_object_and_nothing_more(spark):
    text = json.dumps(READING)
    cases = {text: True, text + "\n": True, " " + text: True, text[:-1] + ', "x": 1, "x": 2}': True,
             text + " junk": False, text + text: False, text + ",1": False, text + "]": False, "[" + text + "]": False, "": False}
    rows = spark.createDataFrame([(k,) for k in cases], "value string")
    got = {r["value"]: r["accepted"] for r in with_metric_json(rows, "value", ["value"]).toDF("value", "accepted", *"abcde").collect()}
    assert got == cases


def test_times_reject_a_line_break_at_the_end(spark):
    rows = spark.createDataFrame([(t + end, end == "") for t in ("2024-01-01 00:00:00", "2024-01-01T00:00:00.000Z")
                                  for end in ("", "\n", "\r\n", " ")], "t string, ok boolean")
    assert all(r["ok"] == (r["log"] is not None) for r in rows.select("ok", log_time("t").alias("log")).collect())
    assert rows.where(iso_utc_time("t").isNotNull()).count() == 1


def test_csv_keeps_line_breaks_in_values(spark, scratch):
    values = ["a\nb", "a\rb", "a\r\nb", "", None, ' "q" ']
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    write_csv(rows, f"{scratch}/csv")
    assert [r["v"] for r in read_csv_headerless(spark, f"{scratch}/csv", rows.schema).orderBy("i").collect()] == values


def test_pagerank_raises_when_it_has_not_converged(spark):
    pairs = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "y"), ("c", "z"), ("c", "y")], "l string, r string")
    with pytest.raises(RuntimeError, match="iterations"):
        bipartite_pagerank(pairs, "l", "r", max_iterations=1)


def test_every_row_without_pm10_gets_a_prediction(spark):
    store = spark.read.parquet(data_path("sf0.001") + "/air_store.parquet")
    store = store.withColumn("temp", F.when(F.col("no2") > 10, F.col("temp")))
    found = models.pm10_from_weather(store)
    assert found.count() == found.where("pm10_predicted is not null").count() == store.where("pm10 is null").count() > 0
    assert models.pm10_from_weather(store.withColumn("pm10", F.lit(None).cast("double"))).where("pm10_predicted is not null").count() == 0


def test_a_new_host_gets_an_anomaly_score(spark):
    rows = [("h", "cpu", f"2024-01-01T00:{m:02d}:00.000Z", float(m % 5)) for m in range(50)]
    rows.append(("new", "cpu", "2024-01-01T01:00:00.000Z", 900.0))
    records = spark.createDataFrame(rows, "host string, metricName string, timestamp string, value double")
    scores = {r["host"]: r for r in metrics.anomaly_scores(records).collect()}
    assert scores["new"]["anomalous"] and scores["new"]["history_n"] == 0


def test_book_tables_are_replaced(spark, scratch):
    for _ in range(2):
        table = books.run_sales_by_month(spark, data_path("sf0.001"), scratch)
    assert spark.read.parquet(f"{scratch}/sales_by_month").count() == table.count() > 0


def test_load_and_report_write_their_profiles(spark, scratch):
    air.run_csv_to_store(spark, data_path("sf0.001"), scratch)
    assert spark.read.parquet(f"{scratch}/profile").count() > 0 and spark.read.parquet(f"{scratch}/rejected").count() >= 0
    air.run_store_reports(spark, data_path("sf0.001"), f"{scratch}/reports")
    assert spark.read.parquet(f"{scratch}/reports/profile").count() > 0
