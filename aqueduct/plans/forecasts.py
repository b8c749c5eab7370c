"""Each station's NO2 of the coming days, by the method that did best there on past weeks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.plans.air import load_store
from aqueduct.session import job_folder
from aqueduct.sinks.files import write_parquet

#: Weeks that each method averages over: the same weekdays of 26 or 8 weeks, or all days of 4 weeks.
BY_WEEKDAY, ALL_DAYS = (26, 8), 4
#: Past weeks to measure the chosen method's error on, and earlier ones to choose it by.
MEASURED, CHOSEN_BY = 4, 8


class Forecast(NamedTuple):
    days: DataFrame  # station_name, date, no2
    errors: DataFrame  # station_name, days_measured, mean_absolute_error


def _methods(week: Column, age: Column) -> list[Column]:
    """Aggregates that hold, for each method, the forecasts for Monday to Sunday."""
    known = F.avg("no2")  # for stations without a reading in the weeks that count
    recent = F.coalesce(F.avg(F.when(age < 7 * ALL_DAYS, F.col("no2"))), known)
    by_weekday = [F.array(*[F.coalesce(F.avg(F.when((age < 7 * weeks) & (week == d), F.col("no2"))), recent) for d in range(7)]) for weeks in BY_WEEKDAY]
    return [*by_weekday, F.array_repeat(recent, 7)]


def forecast_no2(store: DataFrame, folder: str, days: int = 7) -> Forecast:
    """Forecast the ``days`` after the latest reading of all stations, for each station with a valid reading.

    Three methods forecast each of the past 12 weeks from the days before it. The one with the smallest
    error on the first 8 of these weeks is taken for the station, and its error on the last 4, which neither
    the forecast nor the choice has seen, is reported. A station without readings in the first 8 weeks takes
    the first method; one without readings in the last 4 has no error. Readings that are null, negative or not
    finite don't count. Both tables are written into ``folder``, as ``forecast`` and ``errors``.
    """
    rows = store.where((F.col("no2") >= 0) & (F.col("no2") < float("inf"))).select("station_name", "date", "no2")
    last = F.lit(rows.agg(F.max("date")).first()[0]).cast("date")
    ago = F.datediff(last, "date")
    # A reading is known to the forecasts of all weeks that start after it; week 0 is the coming one.
    weeks = F.sequence(F.lit(0), F.least(F.floor(ago / 7).cast("int"), F.lit(MEASURED + CHOSEN_BY)))
    known = rows.select("station_name", "no2", F.weekday("date").alias("weekday"), ago.alias("ago"), F.explode(weeks).alias("week"))
    learned = known.groupBy("station_name", "week").agg(F.array(*_methods(F.col("weekday"), F.col("ago") - 7 * F.col("week"))).alias("forecasts"))

    past = rows.select("station_name", "no2", F.weekday("date").alias("weekday"), (F.floor(ago / 7) + 1).cast("int").alias("week"))
    past = past.where(F.col("week") <= MEASURED + CHOSEN_BY).join(learned, ["station_name", "week"])
    error = [F.abs(F.col("no2") - F.col("forecasts")[m][F.col("weekday")]) for m in range(len(BY_WEEKDAY) + 1)]
    recent = F.col("week") <= MEASURED
    tested = past.groupBy("station_name").agg(
        F.array(*[F.avg(F.when(~recent, e)) for e in error]).alias("earlier"), F.array(*[F.avg(F.when(recent, e)) for e in error]).alias("later"),
        F.count(F.when(recent, 1)).alias("days_measured"))
    best = F.greatest(F.coalesce(F.array_position("earlier", F.array_min("earlier")), F.lit(1)), F.lit(1)).cast("int") - 1
    coming = learned.where("week = 0").join(tested, "station_name", "left").withColumn("best", best)

    errors = coming.select("station_name", F.coalesce("days_measured", F.lit(0)).alias("days_measured"), F.get("later", F.col("best")).alias("mean_absolute_error"))
    dates = F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, days)))
    ahead = coming.select("station_name", F.get("forecasts", F.col("best")).alias("no2"), dates.alias("date"))
    ahead = ahead.select("station_name", "date", F.get("no2", F.weekday("date")).alias("no2"))
    spark = store.sparkSession
    for table, name in (ahead, "forecast"), (errors, "errors"):
        write_parquet(table, f"{folder}/{name}")
    return Forecast(*[spark.read.schema(t.schema).parquet(f"{folder}/{name}") for t, name in ((ahead, "forecast"), (errors, "errors"))])


def run_forecast_no2(spark: SparkSession, root: str) -> DataFrame:
    return forecast_no2(load_store(spark, root), job_folder(spark, "no2_forecast")).days
