"""From which direction polluted air reaches a station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.plans.air import load_store
from aqueduct.schemas import POLLUTANTS

DIRECTIONS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]


def wind_direction(eastward: Column, northward: Column) -> Column:
    """The nearest of eight directions that the wind comes from, 'calm' without any, given where it moves to."""
    eighths = F.round(F.degrees(F.atan2(-eastward, -northward)) / 45).cast("int")
    names = F.array(*map(F.lit, DIRECTIONS))
    return F.when((eastward == 0) & (northward == 0), "calm").otherwise(F.get(names, F.pmod(eighths, F.lit(8))))


def means_by_wind_direction(store: DataFrame) -> DataFrame:
    """Readings and mean pollutants per station and wind direction. Rows without a finite wind are left out."""
    finite = [F.abs(c) < float("inf") for c in ("wind_speed_u", "wind_speed_v")]  # NaN counts as larger
    rows = store.where(finite[0] & finite[1]).withColumn("direction", wind_direction(F.col("wind_speed_u"), F.col("wind_speed_v")))
    return rows.groupBy("station_name", "direction").agg(F.count("*").alias("readings"), *[F.avg(p).alias(f"avg_{p}") for p in POLLUTANTS])


def run_means_by_wind_direction(spark: SparkSession, root: str) -> DataFrame:
    return means_by_wind_direction(load_store(spark, root))


# Reference SQL (DuckDB) over a view named air_store. A direction's sector ends where one speed is 1 + sqrt(2) times the other.
MEANS_BY_WIND_DIRECTION_SQL = """
with w as (select *, wind_speed_u as u, wind_speed_v as v, 1 + sqrt(2) as edge from air_store where isfinite(wind_speed_u) and isfinite(wind_speed_v)),
d as (select *, case when abs(u) > edge * abs(v) then '' when v < 0 then 'N' when v > 0 then 'S' else '' end
             || case when abs(v) > edge * abs(u) then '' when u < 0 then 'E' when u > 0 then 'W' else '' end as named from w)
select station_name, case named when '' then 'calm' else named end as direction, count(*) as readings,
       avg(no2) as avg_no2, avg(o3) as avg_o3, avg(pm10) as avg_pm10 from d group by 1, 2"""
