"""Air-quality stations over time and among each other: gap-free daily series, and neighbours' readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aqueduct.functions.columns import day_number
from aqueduct.operators.sphere import near_places
from aqueduct.plans.air import load_store
from aqueduct.schemas import POLLUTANTS


def no2_against_neighbours(store: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Each NO2 reading with the number and mean of the same day's readings at other stations nearby.

    Readings without a neighbour are left out; stations that share coordinates are neighbours. The store
    holds one row per station and day. Readings are first summed per day and place, so a place with very
    many stations costs no more than one row a day wherever it is near.
    """
    rows = store.where(F.col("no2").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    rows = rows.select("station_name", "date", "no2", "latitude", "longitude")
    place = ["latitude", "longitude"]
    sums = rows.groupBy("date", *[F.col(c).alias(f"near_{c}") for c in place]).agg(F.count("*").alias("n"), F.sum("no2").alias("sum"))
    around = near_places(rows, *place, radius_km).join(sums, [f"near_{c}" for c in place]).groupBy("date", *place).agg(
        F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    found = rows.join(around, ["date", *place]).withColumn("neighbours", F.col("n") - 1).where("neighbours > 0")
    return found.select("station_name", "date", "no2", "neighbours", ((F.col("sum") - F.col("no2")) / F.col("neighbours")).alias("neighbour_no2"))


def daily_series_filled(store: DataFrame, measures: list[str] = POLLUTANTS) -> DataFrame:
    """A row for each station and day from its first to its last, with missing measures on a straight line.

    A missing value lies between the station's nearest earlier and later ones, by days, and stays null
    when either is missing. ``<measure>_filled`` tells which values were worked out so.
    """
    known = store.select("station_name", "date", *measures)
    spans = known.groupBy("station_name").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("station_name", F.explode(F.sequence("first", "last")).alias("date"))
    rows = known.withColumn("_stored", F.lit(True))
    same = days.station_name.eqNullSafe(rows.station_name) & (days.date == rows.date)
    rows = days.join(rows, same, "left").select(days.station_name, days.date, *measures)
    # A window holds the days of one station: a calendar, however many stations there are.
    order = Window.partitionBy("station_name").orderBy("date")
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    columns = []
    for name in measures:
        point = F.when(F.col(name).isNotNull(), F.struct(day_number("date").alias("day"), F.col(name).alias("value")))
        a, b = F.last(point, ignorenulls=True).over(before), F.first(point, ignorenulls=True).over(after)
        rows = rows.withColumns({f"_a_{name}": a, f"_b_{name}": b})
        a, b = F.col(f"_a_{name}"), F.col(f"_b_{name}")
        line = a.value + (b.value - a.value) * (day_number("date") - a.day) / (b.day - a.day)
        columns.append((F.coalesce(name, F.when(a.day < b.day, line)), F.col(name).isNull() & a.isNotNull() & b.isNotNull()))
    return rows.select("station_name", "date", *[value.alias(n) for n, (value, _) in zip(measures, columns)],
                       *[filled.alias(f"{n}_filled") for n, (_, filled) in zip(measures, columns)])


def run_no2_against_neighbours(spark: SparkSession, root: str) -> DataFrame:
    return no2_against_neighbours(load_store(spark, root))


def run_daily_series_filled(spark: SparkSession, root: str) -> DataFrame:
    return daily_series_filled(load_store(spark, root))


# Reference SQL (DuckDB) over a view named air_store.
NO2_AGAINST_NEIGHBOURS_SQL = """
with r as (select station_name, date, no2, radians(latitude) as a, radians(longitude) as b from air_store
           where no2 is not null and latitude is not null and longitude is not null)
select x.station_name, x.date, x.no2, count(*) as neighbours, avg(y.no2) as neighbour_no2
from r x join r y on x.date = y.date and x.station_name <> y.station_name
where 2 * 6371 * asin(sqrt(least(1, sin((x.a - y.a) / 2) ** 2 + cos(x.a) * cos(y.a) * sin((x.b - y.b) / 2) ** 2))) <= 10
group by 1, 2, 3"""
DAILY_SERIES_FILLED_SQL = """
with d as (select station_name, unnest(generate_series(min(date), max(date), interval 1 day))::date as date from air_store group by 1),
r as (select d.station_name, d.date, no2, o3, pm10 from d left join air_store s on s.station_name = d.station_name and s.date = d.date),
f as (select *, """ + ", ".join(
    f"last_value(case when {c} is not null then date end ignore nulls) over before as {c}_d1, last_value({c} ignore nulls) over before as {c}_v1, "
    f"first_value(case when {c} is not null then date end ignore nulls) over after as {c}_d2, first_value({c} ignore nulls) over after as {c}_v2"
    for c in POLLUTANTS) + """
      from r window before as (partition by station_name order by date rows between unbounded preceding and current row),
                    after as (partition by station_name order by date rows between current row and unbounded following))
select station_name, date, """ + ", ".join(
    f"coalesce({c}, {c}_v1 + ({c}_v2 - {c}_v1) * (date - {c}_d1) / nullif({c}_d2 - {c}_d1, 0)) as {c}" for c in POLLUTANTS) + ", " + ", ".join(
    f"{c} is null and {c}_v1 is not null and {c}_v2 is not null as {c}_filled" for c in POLLUTANTS) + " from f"
