import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqueduct.operators.aggregate import profile
from aqueduct.operators.caching import cached_reports
from aqueduct.operators.pagerank import bipartite_pagerank
from aqueduct.operators.sessions import bucket_summaries, merge_bucket_summaries, session_rows, sessionize
from aqueduct.operators.upsert import keyed_upsert
from aqueduct.plans import air, logs
from aqueduct.schemas import AIR_STORE_COLUMNS
from tests.conftest import data_path


def _power_iteration(edges, damping=0.85):
    left = sorted({a for a, _ in edges})
    right = sorted({b for _, b in edges})
    index = {("l", a): i for i, a in enumerate(left)}
    index.update({("r", b): len(left) + i for i, b in enumerate(right)})
    n = len(index)
    src = [index[("l", a)] for a, b in edges] + [index[("r", b)] for a, b in edges]
    dst = [index[("r", b)] for a, b in edges] + [index[("l", a)] for a, b in edges]
    src, dst = np.array(src), np.array(dst)
    deg = np.bincount(src, minlength=n).astype(float)
    x = np.full(n, 1.0 / n)
    for _ in range(5000):
        y = (1 - damping) / n + damping * np.bincount(dst, weights=x[src] / deg[src], minlength=n)
        if np.abs(y - x).sum() < 1e-15:
            break
        x = y
    return {b: x[index[("r", b)]] for b in right}, x.sum()


@pytest.mark.parametrize("min_hub_edges", [1, 1_000_000])
def test_pagerank_matches_power_iteration(spark, min_hub_edges):
    # A made-up graph with a hub item, a repeated pair and an id shared by a user and an item.
    pairs = [("u1", "i1"), ("u1", "i2"), ("u2", "i1"), ("u3", "i1"), ("u3", "i3"),
             ("u4", "i4"), ("u1", "i1"), ("x", "x"), ("u2", "x"), (None, "i9"), ("u9", None)]
    df = spark.createDataFrame(pairs, "user_id string, item_id string")
    scores = bipartite_pagerank(df, "user_id", "item_id", min_hub_edges=min_hub_edges)
    got = {r.id: r.score for r in scores.collect() if r.side == 1}
    edges = sorted({(a, b) for a, b in pairs if a is not None and b is not None})
    want, total = _power_iteration(edges)
    assert abs(total - 1) < 1e-12
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_pagerank_takes_few_iterations_on_a_graph_that_hardly_mixes(spark):
    # A made-up chain of 40 users and items: what a power iteration gets wrong at one end takes long to reach the other.
    pairs = [(f"u{k}", f"i{k + step}") for k in range(40) for step in (0, 1)] + [("u0", f"j{k}") for k in range(20)]
    df = spark.createDataFrame(pairs, "user_id string, item_id string")
    scores = bipartite_pagerank(df, "user_id", "item_id", max_iterations=30).collect()
    want, _ = _power_iteration(pairs)
    assert abs(sum(r.score for r in scores) - 1) < 1e-9
    assert {r.id for r in scores if r.side == 1} == set(want)
    assert all(abs(r.score - want[r.id]) < 1e-9 for r in scores if r.side == 1)


def test_pagerank_on_odd_logs_sums_with_users_to_one(spark):
    root = data_path("odd")
    df = spark.read.parquet(f"{root}/user_logs.parquet")
    scores = bipartite_pagerank(df, "user_id", "item_id")
    assert abs(scores.agg(F.sum("score")).first()[0] - 1.0) < 1e-9


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_sessions_split_on_gaps_longer_than_the_limit(spark):
    # Made-up activity: exactly 30 minutes apart stays one session, 30 minutes and a second
    # apart starts a new one; a repeated row counts twice.
    rows = [("a", _t("2024-01-01 00:00:00"), "i1"), ("a", _t("2024-01-01 00:30:00"), "i2"),
            ("a", _t("2024-01-01 00:30:00"), "i2"), ("a", _t("2024-01-01 01:00:01"), None),
            ("b", _t("2024-01-01 00:10:00"), None), (None, _t("2024-01-01 00:00:00"), "i1"),
            ("b", None, "i1")]
    df = spark.createDataFrame(rows, "user_id string, time timestamp, item_id string")
    got = sorted(tuple(r) for r in sessionize(df, "user_id", "time", "item_id", 1800).collect())
    assert got == [
        ("a", _t("2024-01-01 00:00:00"), _t("2024-01-01 00:30:00"), 3, 2),
        ("a", _t("2024-01-01 01:00:01"), _t("2024-01-01 01:00:01"), 1, 0),
        ("b", _t("2024-01-01 00:10:00"), _t("2024-01-01 00:10:00"), 1, 0),
    ]


def test_sessions_that_go_on_over_slices_of_time_equal_a_plain_walk(spark):
    # Made-up activity in seconds around 1970, with a gap of 10: long and short sessions, slices being 240 long.
    draw = random.Random(7)
    rows = [(u, t, draw.choice([None, "x", "y", f"i{t % 9}"])) for u, share in (("a", 0.3), ("b", 0.05), ("c", 0.01))
            for t in range(-700, 1500) if draw.random() < share]
    rows += rows[::5] + [("d", 239, "x"), ("d", 240, "x"), ("d", 479, None), ("d", 490, "x"), ("e", 239, "x"), ("e", 249, "y"), ("e", 260, None)]
    want = []
    for u, t, i in sorted(rows, key=lambda r: r[:2]):
        if not want or want[-1][0] != u or t - want[-1][2] > 10:
            want.append([u, t, t, 0, set()])
        want[-1][2:4] = t, want[-1][3] + 1
        want[-1][4] |= {i} - {None}
    df = spark.createDataFrame(rows, "u string, t long, i string").withColumn("t", F.timestamp_seconds("t"))
    got = sessionize(df, "u", "t", "i", 10).select("u", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "events", "distinct_items")
    assert sorted(map(tuple, got.collect())) == sorted((*w[:4], len(w[4])) for w in want)


def _steps(df):
    """Names of the plan's operators from the result down, along the first branch."""
    plan, names = df._jdf.queryExecution().sparkPlan(), []
    while True:
        names.append(plan.nodeName())
        if plan.children().isEmpty():
            return names
        plan = plan.children().head()


def test_session_rows_are_dealt_out_before_they_are_summed(spark):
    df = spark.range(10).select(F.col("id").cast("string").alias("u"), F.timestamp_seconds("id").alias("t"))
    buckets, items = bucket_summaries(session_rows(df, "u", "t", "u", 1800))
    for summary in (buckets, items, *merge_bucket_summaries(buckets, items)):
        steps = _steps(summary)
        last = max(k for k, name in enumerate(steps) if name == "HashAggregate")
        assert "Exchange" in steps[last:]


def test_upsert_keeps_one_row_per_key(spark):
    store = spark.createDataFrame([("s", 1, 1.0), ("s", 2, 2.0), ("t", 1, 3.0)],
                                  "station string, day int, v double")
    updates = spark.createDataFrame([("s", 1, 9.0), ("s", 1, 8.0), ("S", 1, 7.0)],
                                    "station string, day int, v double")
    got = sorted(tuple(r) for r in keyed_upsert(store, updates, ["station", "day"]).collect())
    assert got == [("S", 1, 7.0), ("s", 1, 8.0), ("s", 2, 2.0), ("t", 1, 3.0)]


def test_rename_positional_rejects_other_column_counts(spark):
    readings = spark.read.parquet(f"{data_path('sf0.001')}/air_readings.parquet")
    with pytest.raises(ValueError):
        air.rename_positional(readings.drop("rel_humidity"))
    with pytest.raises(ValueError):
        air.rename_positional(readings.withColumn("extra", F.lit(1)))
    assert air.rename_positional(readings).columns == AIR_STORE_COLUMNS


def test_profile_of_one_row_has_null_stddev(spark):
    df = spark.createDataFrame([(1.0, None)], "a double, b double")
    got = {r.column_name: r for r in profile(df, ["a", "b"]).collect()}
    assert got["a"]["count"] == 1 and got["a"].stddev is None and got["a"].mean == 1.0
    assert got["b"]["count"] == 0 and got["b"].mean is None and got["b"]["max"] is None


def test_cached_reports_equal_uncached_and_release_the_cache(spark):
    df = spark.read.parquet(f"{data_path('odd')}/user_logs.parquet")
    cached = logs.user_log_reports(df)
    assert not df.storageLevel.useMemory
    plain = (df.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"),
                                       F.count_distinct("item_id").alias("unique_items"),
                                       F.max("timestamp").alias("most_recent_action")))
    assert sorted(map(tuple, cached.collect()), key=str) == \
        sorted(map(tuple, plain.collect()), key=str)


def test_cached_reports_scan_held_copy(spark):
    df = spark.read.parquet(f"{data_path('sf0.001')}/user_logs.parquet")
    seen = {}

    def report(held):
        seen["plan"] = held.groupBy("user_id").count()._jdf.queryExecution().executedPlan() \
            .toString()
        return held.groupBy("user_id").count()
    cached_reports(df, {"r": report})
    assert "InMemoryTableScan" in seen["plan"]
