"""Editions of a work, winds at a station, lost messages, shared logs and forecasts."""

import datetime as dt
import hashlib
import hmac

import pytest

from aqueduct.plans import delivery, editions, forecasts, metrics, sharing, winds
from tests.conftest import data_path
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql, table", [
    (editions.run_group_editions, editions.GROUP_EDITIONS_SQL, "book_wide"),
    (winds.run_means_by_wind_direction, winds.MEANS_BY_WIND_DIRECTION_SQL, "air_store")])
def test_matches_reference_sql(spark, folder, job, sql, table):
    assert_same_rows(job(spark, data_path(folder)), sql, data_path(folder), [table])


def test_a_long_chain_of_editions_is_one_work(spark):
    # Made-up books: each id shares one title with the next.
    rows = [(f"b{k:03}", f" Title  {k + d} ", "a") for k in range(60) for d in (0, 1)]
    rows += [("c1", "Title 5", "other"), ("c2", None, "a"), ("c3", "  ", "a"), ("c4", " ", "a"), (None, "title 1", "a"), ("c5", "title 7", " ")]
    found = editions.group_editions(spark.createDataFrame(rows * 2, "book_id string, title string, author_id string"))
    assert {tuple(r) for r in found.collect()} == {(f"b{k:03}", "b000", 60) for k in range(60)} | {(f"c{k}", f"c{k}", 1) for k in range(1, 6)}


def test_wind_comes_from_where_it_does_not_go(spark):
    speeds = [(3.0, 0.0, "W"), (0.0, -3.0, "N"), (-1.0, 0.0, "E"), (0.0, 2.0, "S"), (-0.0, 0.0, "calm"), (1.0, 1.0, "SW"), (-1.0, -1.0, "NE"),
              (1.0, -1.0, "NW"), (-1.0, 1.0, "SE"), (1.0, 2.5, "S"), (1.0, 2.4, "SW")]
    rows = [(f"{k}-{scale}", u * scale, v * scale, None, None, None) for k, (u, v, _) in enumerate(speeds) for scale in (1.0, 1e-9, 1e9)]
    rows += [("none", float("nan"), 1.0, None, None, None), ("none", 1.0, float("-inf"), None, None, None), ("none", None, 1.0, None, None, None)]
    store = spark.createDataFrame(rows, "station_name string, wind_speed_u double, wind_speed_v double, no2 double, o3 double, pm10 double")
    found = {r.station_name: r.direction for r in winds.means_by_wind_direction(store).collect()}
    assert found == {f"{k}-{scale}": d for k, (_, _, d) in enumerate(speeds) for scale in (1.0, 1e-9, 1e9)}


def test_audit_finds_lost_and_repeated_messages(spark):
    topic = metrics.load_json_topic(spark, data_path("sf0.001"))
    readings = metrics.accepted_json_readings(topic)
    sent = metrics.encode_records(readings).selectExpr("cast(value as binary) as value", "0 as partition", "0L as offset", "timestamp'2024-01-01' as timestamp").checkpoint()
    assert delivery.audit_delivery(topic, sent).count() == 0
    twice = {tuple(r)[:5]: (r.published, r.delivered) for r in delivery.audit_delivery(topic, sent.union(sent)).collect()}
    assert len(twice) == readings.select("metricName", "value", "timestamp", "host", "region").distinct().count()
    assert all(2 * published == delivered for published, delivered in twice.values())
    lost = delivery.audit_delivery(topic, sent.limit(0)).collect()
    assert {tuple(r)[:5]: r.published for r in lost} == {k: published for k, (published, _) in twice.items()}
    assert all(r.delivered == 0 for r in lost)


@pytest.mark.parametrize("secret", ["a made-up secret", "a long made-up secret, " * 5])
def test_shared_logs_hold_codes_for_users(spark, scratch, secret):
    logs = spark.read.parquet(f"{data_path('odd')}/user_logs.parquet")
    shared = sharing.export_without_user_ids(logs, f"{scratch}/a", secret)

    def code(user):
        return None if user is None else hmac.new(secret.encode(), user.encode(), hashlib.sha256).hexdigest()

    expected = [(code(r.user_id), r.timestamp, r.action, r.item_id and r.item_id.split("?")[0]) for r in logs.collect()]
    assert normalized(map(tuple, shared.collect())) == normalized(expected)
    own = [sharing.export_without_user_ids(logs, f"{scratch}/{name}").select("user_code").where("user_code is not null") for name in "bc"]
    assert own[0].intersect(own[1]).count() == 0 and own[0].distinct().count() == logs.select("user_id").dropna().distinct().count()


def days_before(end, count):
    return [end - dt.timedelta(days=k) for k in range(count)]


def test_forecasts_follow_the_weekday_and_errors_are_measured(spark, scratch):
    # Made-up stations: one follows the weekday, one has a new level, one fell silent, one has a single reading.
    end = dt.date(2024, 5, 15)
    rows = [("weekly", d, 10.0 ** d.weekday()) for d in days_before(end, 365)] + [("weekly", d, 1e9) for d in days_before(end, 700)[365:]]
    rows += [("level", d, 5.0 if k < 100 else 80.0) for k, d in enumerate(days_before(end, 400))]
    rows += [("silent", dt.date(2010, 1, 1), 7.0), ("new", end, 3.0), ("invalid", end, -1.0), ("invalid", end, float("nan")), ("invalid", end, None),
             ("invalid", end + dt.timedelta(days=9), float("inf"))]
    store = spark.createDataFrame(rows, "station_name string, date date, no2 double")
    found = forecasts.forecast_no2(store, scratch, 10)
    got = {(r.station_name, r.date): r.no2 for r in found.days.collect()}
    ahead = [end + dt.timedelta(days=k) for k in range(1, 11)]
    expected = {(s, d): v for d in ahead for s, v in [("weekly", 10.0 ** d.weekday()), ("level", 5.0), ("silent", 7.0), ("new", 3.0)]}
    assert got == pytest.approx(expected)
    errors = {r.station_name: (r.days_measured, r.mean_absolute_error) for r in found.errors.collect()}
    assert errors == {"weekly": (28, pytest.approx(0)), "level": (28, pytest.approx(0)), "silent": (0, None), "new": (0, None)}


def test_every_station_gets_each_day(spark, scratch):
    store = spark.read.parquet(f"{data_path('sf0.01')}/air_store.parquet")
    found = forecasts.forecast_no2(store, scratch)
    valid = store.where("no2 >= 0 and no2 < double('inf')")
    assert found.days.count() == 7 * valid.select("station_name").distinct().count()
    assert found.days.where("no2 is null or no2 < 0").count() == 0
