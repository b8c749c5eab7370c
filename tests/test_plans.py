import pytest

from aqueduct import tables
from aqueduct.operators.aggregate import filter_by_key
from aqueduct.plans import air, books, logs, metrics
from tests.conftest import data_path

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroups")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _jobs():
    store = [air.store_profile, air.store_reports, air.rolling_7day_no2, air.rollup_station_year,
             air.top_stations_by_no2, air.pollutant_quantiles_approx, air.monthly_completeness]
    book = [books.sales_by_title, books.sales_by_author_name, books.sales_by_month,
            books.genre_year_cube, books.genre_quarter_pivot, books.top_authors_per_month,
            books.author_raw_vs_distinct, books.monthly_running_totals]
    log = [logs.sessions, logs.weekly_retention, logs.last_action_per_user,
           logs.unique_items_per_user_approx, logs.daily_active_users]
    metric = [metrics.latest_per_host, metrics.outlier_readings, metrics.host_region_summary]
    topic = [metrics.redelivery_dedup, metrics.ingest_lag_by_partition]
    return ([(f, tables.AIR_STORE) for f in store] + [(f, tables.BOOK_WIDE) for f in book]
            + [(f, tables.USER_LOGS) for f in log] + [(f, tables.METRIC_RECORDS) for f in metric]
            + [(f, tables.METRIC_JSON_TOPIC) for f in topic])


@pytest.mark.parametrize("job,table", _jobs(), ids=lambda x: getattr(x, "__name__", x))
def test_jobs_run_without_python_evaluation(spark, job, table):
    df = job(tables.load(spark, data_path("sf0.001"), table))
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_protobuf_decoding_is_the_python_step(spark):
    topic = tables.load(spark, data_path("sf0.001"), tables.METRIC_PROTO_TOPIC)
    assert "ArrowEvalPython" in _plan(metrics.decode_proto_messages(topic))


def test_scans_read_only_the_columns_a_report_uses(spark):
    book = tables.load(spark, data_path("sf0.001"), tables.BOOK_WIDE)
    plan = _plan(books.sales_by_author_name(book))
    assert "ReadSchema: struct<author_name:string,quantity:int,price:decimal(10,2)>" in plan


def test_key_filters_reach_the_parquet_scan(spark):
    records = tables.load(spark, data_path("sf0.001"), tables.METRIC_RECORDS)
    plan = _plan(filter_by_key(records, "metricName", "cpu_usage_percentage"))
    assert "PushedFilters: [IsNotNull(metricName), EqualTo(metricName,cpu_usage_percentage)]" \
        in plan


def test_store_reports_share_one_scan_and_one_shuffle(spark):
    store = tables.load(spark, data_path("sf0.001"), tables.AIR_STORE)
    plan = _plan(air.store_reports(store))
    assert plan.count("FileScan parquet") == 1 and "Expand" in plan


def test_sessions_read_and_shuffle_the_log_once(spark):
    df = logs.sessions(tables.load(spark, data_path("sf0.001"), tables.USER_LOGS))
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1


def test_top_authors_limit_rows_before_the_shuffle(spark):
    book = tables.load(spark, data_path("sf0.001"), tables.BOOK_WIDE)
    plan = _plan(books.top_authors_per_month(book))
    assert "WindowGroupLimit" in plan and "Partial" in plan
