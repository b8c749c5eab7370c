import math

import pytest

from aqueduct.plans import air, books, logs, metrics
from tests.conftest import data_path
from tests.oracle import duckdb_rows


def _within_rank(values, fraction, got, n):
    """True when ``got`` is a group value whose rank is within 0.01 n of fraction * n."""
    values = sorted(values)
    target = fraction * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def _groups(rows):
    out = {}
    for key, value in rows:
        out.setdefault(key, []).append(value)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pollutant_quantiles_rank_error(spark, folder):
    root = data_path(folder)
    exact = {}
    for p in ["no2", "o3", "pm10"]:
        for (station, value) in duckdb_rows(
                f"select station_name, {p} from air_store where {p} is not null", root,
                ["air_store"]):
            exact.setdefault((station, p), []).append(value)
    got = air.run_pollutant_quantiles_approx(spark, root).collect()
    assert {(r.station_name, r.pollutant) for r in got} == set(exact)
    for r in got:
        values = exact[(r.station_name, r.pollutant)]
        assert r.n == len(values)
        for f, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert _within_rank(values, f, v, r.n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantity_quartiles_rank_error(spark, folder):
    root = data_path(folder)
    exact = _groups(duckdb_rows(
        "select genre, quantity from (select distinct * from book_wide) "
        "where quantity is not null", root, ["book_wide"]))
    got = books.run_quantity_quantiles_approx(spark, root).collect()
    assert {r.genre for r in got} == set(exact)
    for r in got:
        for f, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            assert _within_rank(exact[r.genre], f, v, r.n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_time_quantiles_rank_error(spark, folder):
    root = data_path(folder)
    exact = _groups(duckdb_rows(
        "select region, value from metric_records where metricName = 'response_time_ms' "
        "and value is not null", root, ["metric_records"]))
    got = metrics.run_response_time_quantiles_approx(spark, root).collect()
    assert {r.region for r in got} == set(exact)
    for r in got:
        assert r.n == len(exact[r.region])
        for f, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            assert _within_rank(exact[r.region], f, v, r.n)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_items_per_user_error(spark, folder):
    root = data_path(folder)
    exact = dict(duckdb_rows("select user_id, count(distinct item_id) from user_logs group by 1",
                             root, ["user_logs"]))
    got = {r.user_id: r.approx_items
           for r in logs.run_unique_items_per_user_approx(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[u] - n) / n if n else got[u] for u, n in exact.items()]
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.99 * len(errors))
    assert all(got[u] == 0 for u, n in exact.items() if n == 0)
