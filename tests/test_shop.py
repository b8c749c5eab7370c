import pytest

from aqueduct.plans import metrics, shop
from aqueduct.streaming import jobs
from tests.conftest import data_path
from tests.oracle import assert_same_rows

TABLES = ["metric_json_topic", "metric_proto_topic", "metric_records", "shop_logs"]
CASES = [
    (shop.run_view_cart_purchase_funnel, shop.VIEW_CART_PURCHASE_FUNNEL_SQL),
    (metrics.run_single_metric_average, metrics.SINGLE_METRIC_AVERAGE_SQL),
    (shop.run_peak_concurrent_sessions, shop.PEAK_CONCURRENT_SESSIONS_SQL),
    (shop.run_peak_rate_per_user, shop.PEAK_RATE_PER_USER_SQL),
    (jobs.run_abandoned_carts_stream, shop.ABANDONED_CARTS_SQL),
    (metrics.run_metric_correlations, metrics.METRIC_CORRELATIONS_SQL),
    (metrics.run_host_silences, metrics.HOST_SILENCES_SQL),
    (metrics.run_topic_offset_gaps, metrics.TOPIC_OFFSET_GAPS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, TABLES)


def test_funnel_needs_each_step_after_the_last_and_in_one_session(spark):
    # Made-up activity: a buys, b carts before viewing, c buys in a later session.
    rows = [("a", "10:00:00", "view"), ("a", "10:01:00", "add_to_cart"), ("a", "10:02:00", " Purchase"),
            ("b", "10:00:00", "add_to_cart"), ("b", "10:01:00", "view"), ("b", "10:02:00", "purchase"),
            ("c", "10:00:00", "view"), ("c", "10:30:00", "add_to_cart"), ("c", "11:00:01", "purchase")]
    logs = spark.createDataFrame([(u, f"2024-01-01 {t}", a, "i") for u, t, a in rows],
                                 "user_id string, timestamp string, action string, item_id string")
    assert [tuple(r) for r in shop.view_cart_purchase_funnel(logs).collect()] == [("i", 3, 2, 1)]


def test_offset_gaps_count_runs_of_missing_offsets(spark):
    rows = [("t", 0, o) for o in (5, 6, 9, 10, 14)] + [("t", 1, 3)]
    topics = spark.createDataFrame(rows, "topic string, partition int, offset long")
    got = sorted(tuple(r) for r in metrics.topic_offset_gaps(topics).collect())
    assert got == [("t", 0, 5, 14, 5, 5, 2), ("t", 1, 3, 3, 1, 0, 0)]
