import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aqueduct.plans import models
from tests.conftest import data_path


def test_pm10_model_beats_the_mean_on_held_out_days(spark):
    store = spark.read.parquet(f"{data_path('sf0.01')}/air_store.parquet")
    rows = models.pm10_training_rows(store)
    train, test = rows.randomSplit([0.8, 0.2], seed=11)
    model = models.fit_pm10_model(train)
    scored = model.transform(test)
    mean = train.agg(F.avg("pm10")).first()[0]
    errors = scored.agg(
        F.sqrt(F.avg((F.col("pm10_predicted") - F.col("pm10")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("pm10")) ** 2)).alias("mean")).first()
    assert errors["model"] <= errors["mean"]


def test_pm10_predictions_cover_rows_without_pm10(spark):
    root = data_path("odd")
    store = spark.read.parquet(f"{root}/air_store.parquet")
    got = models.run_pm10_from_weather(spark, root)
    assert got.count() == store.where(F.col("pm10").isNull()).count()
    assert got.where(F.col("pm10_predicted").isNull()).count() == 0


def test_station_clusters_assign_each_station_to_its_nearest_centre(spark):
    root = data_path("sf0.01")
    got = {r.station_name: r.cluster for r in models.run_station_clusters(spark, root).collect()}
    names = pq.read_table(f"{root}/air_store.parquet", columns=["station_name"]).column(0)
    assert set(got) == {n for n in names.to_pylist() if n is not None}
    assert len(set(got.values())) <= 4
    profiles = models.station_profiles(spark.read.parquet(f"{root}/air_store.parquet")).toPandas()
    columns = models.POLLUTANTS + models.WEATHER_FEATURES
    x = profiles[columns].astype(float)
    x = x.fillna(x.mean())
    z = ((x - x.mean()) / x.std(ddof=1)).fillna(0.0).to_numpy()
    labels = np.array([got[s] for s in profiles.station_name])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    for row, label in zip(z, labels):
        distances = {c: np.sum((row - m) ** 2) for c, m in centres.items()}
        assert distances[label] <= min(distances.values()) + 1e-6


def test_next_action_model_beats_the_majority_action_on_later_rows(spark):
    logs = spark.read.parquet(f"{data_path('sf0.01')}/user_logs.parquet")
    transitions = models.action_transitions(logs)
    cut = transitions.agg(F.percentile_approx(F.unix_micros("time"), 0.8)).first()[0]
    train = transitions.where(F.unix_micros("time") < cut)
    test = transitions.where(F.unix_micros("time") >= cut)
    model = models.next_action_model(train)
    scored = models.predict_next_action(model, test)
    accuracy = scored.agg(F.avg((F.col("predicted") == F.col("action")).cast("double"))).first()[0]
    majority = train.groupBy("action").count().orderBy(F.desc("count")).first()["action"]
    baseline = test.agg(F.avg((F.col("action") == majority).cast("double"))).first()[0]
    assert accuracy >= baseline


def test_transitions_follow_each_users_time_order(spark):
    # Made-up activity of one user over two days; the first action of day two follows the
    # last action of day one.
    rows = [("u", "2024-01-01 10:00:00", "view", "i1"), ("u", "2024-01-01 11:00:00", "Click", "i1"),
            ("u", "2024-01-02 09:00:00", " purchase", "i1"), ("v", "2024-01-01 10:00:00", "view",
                                                              None)]
    df = spark.createDataFrame(rows, "user_id string, timestamp string, action string, "
                                     "item_id string")
    got = sorted((r.user_id, r.prev_action, r.action)
                 for r in models.action_transitions(df).collect())
    assert got == [("u", "click", "purchase"), ("u", "view", "click")]


def test_next_action_follows_from_two_actions_and_their_items(spark):
    # Made-up activity: after two clicks a user buys if both were on one item, else views. Rows
    # stand seconds or minutes apart, so contexts reach across buckets of time.
    rows = []
    for u in range(40):
        second = f"i{u % 2}"
        for k, (action, item) in enumerate([("click", "i0"), ("click", second), ("purchase" if u % 2 == 0 else "view", "i0")]):
            rows.append((f"u{u}", f"2024-01-01 10:{k * (u % 3):02}:{k:02}", action, item))
    df = spark.createDataFrame(rows, "user_id string, timestamp string, action string, item_id string")
    train, test = (models.action_transitions(df.where(f"int(substr(user_id, 2)) {half} 20")) for half in ("<", ">="))
    scored = models.predict_next_action(models.next_action_model(train), test).collect()
    assert len(scored) == 40 and all(r.predicted == r.action for r in scored)
    unknown = test.where("earlier_action != ''").selectExpr("* except (earlier_action)", "'search' as earlier_action")
    assert {r.predicted for r in models.predict_next_action(models.next_action_model(train), unknown).collect()} == {"click"}


def test_sales_forecast_matches_a_least_squares_line(spark):
    import datetime as dt

    from aqueduct.plans import books
    from tests.oracle import duckdb_rows
    root = data_path("sf0.001")
    monthly = duckdb_rows("""
        select g.genre, cast(date_trunc('month', s.sale_date) as date) as month,
               cast(sum(s.quantity * s.price) as double) as revenue
        from (select distinct sale_id, book_id, sale_date, quantity, price from book_wide
              where book_id is not null and sale_date is not null) s
        join (select distinct book_id, genre from book_wide where book_id is not null) g
          on s.book_id = g.book_id
        group by 1, 2 having sum(s.quantity * s.price) is not null""", root, ["book_wide"])
    series = {}
    for genre, month, revenue in monthly:
        series.setdefault(genre, []).append(((month.year - 2000) * 12 + month.month - 1, revenue))
    got = {(r.genre, r.step): r for r in books.run_monthly_sales_forecast(spark, root).collect()}
    assert {g for g, _ in got} == set(series)
    for genre, points in series.items():
        t = np.array([p[0] for p in points], dtype=float)
        y = np.array([p[1] for p in points])
        last = int(t.max())
        for step in (1, 2, 3):
            if len(points) > 1 and np.ptp(t) > 0:
                slope, intercept = np.polyfit(t, y, 1)
                want = max(intercept + slope * (last + step), 0.0)
            else:
                want = max(float(y.mean()), 0.0)
            row = got[(genre, step)]
            year, month = divmod(last + step, 12)
            assert row.sale_month == dt.date(2000 + year, month + 1, 1).strftime("%Y-%m")
            assert abs(row.forecast_sales - want) <= 1e-6 * max(1.0, abs(want))


def test_anomaly_scores_only_score_later_readings(spark):
    from aqueduct.plans import metrics
    root = data_path("odd")
    scored = metrics.run_anomaly_scores(spark, root)
    rows = scored.collect()
    assert rows and all(r.anomalous == (r.anomaly_score > 3.5) for r in rows)
    assert all(r.history_n >= 0 and r.mad >= 0 for r in rows)
    assert any(r.history_n == 0 for r in rows)  # a host's first reading of a metric is scored too
    first_scored = min(r.event_time for r in rows)
    history_times = (spark.read.parquet(f"{root}/metric_records.parquet")
                     .select(metrics.iso_utc_time("timestamp").alias("t")).where("t is not null"))
    assert history_times.where(F.col("t") >= first_scored).count() >= len(rows)
