"""Air-quality readings before they are loaded: cleaned, and compared with the store."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators.upsert import split_null_keys
from aqueduct.plans.air import load_readings, load_store, rename_positional
from aqueduct.schemas import AIR_KEY, AIR_MEASURES, AIR_STORE_COLUMNS, POLLUTANTS
from aqueduct.session import job_folder
from aqueduct.sinks.files import read_split, write_parquet, write_split


def compare_with_store(readings: DataFrame, store: DataFrame) -> DataFrame:
    """Each incoming station and date with its ``status``, and the columns that differ from the store.

    A key whose rows aren't all equal is 'conflicting', one that the store lacks 'new', and any other
    'unchanged' or 'changed'. Nulls compare equal. Rows without a station or a date are left out, and a
    number of columns other than the store's raises ``ValueError``.
    """
    incoming, _ = split_null_keys(rename_positional(readings), AIR_KEY)
    row = F.struct(*AIR_MEASURES)
    keyed = incoming.groupBy(*AIR_KEY).agg(F.min(row).alias("new"), F.max(row).alias("other"))
    both = keyed.join(store.select(*AIR_KEY, row.alias("old")), AIR_KEY, "left")
    differ = F.concat_ws(",", *[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), c) for c in AIR_MEASURES])
    status = (F.when(~F.col("new").eqNullSafe(F.col("other")), "conflicting").when(F.col("old").isNull(), "new")
              .when(differ == "", "unchanged").otherwise("changed"))
    return both.select(*AIR_KEY, status.alias("status"), F.when(status == "changed", differ).alias("changed_columns"))


def clean_readings(readings: DataFrame, folder: str) -> DataFrame:
    """One row for each station and date, without error codes, repeats and contradictions.

    Spaces around station names go, and NaN and pollutants below 0 count as missing. The rows of a station
    and date then complete each other. Where two of them name different values in a column, all of them go
    to ``folder``/contradictory, and rows without a station or a date to ``folder``/rejected, as they came.
    """
    raw = rename_positional(readings)
    station = F.nullif(F.trim("station_name"), F.lit(""))
    known = {c: ~F.isnan(c) & (F.col(c) >= 0 if c in POLLUTANTS else F.lit(True)) for c in AIR_MEASURES}
    cleaned, _ = split_null_keys(raw.select(station.alias("station_name"), "date", *[F.when(ok, F.col(c)).alias(c) for c, ok in known.items()]), AIR_KEY)
    days = cleaned.groupBy(*AIR_KEY).agg(*[F.max(c).alias(c) for c in AIR_MEASURES], *[F.min(c).alias(f"least_{c}") for c in AIR_MEASURES])
    clash = reduce(or_, [F.coalesce(F.col(c) != F.col(f"least_{c}"), F.lit(False)) for c in AIR_MEASURES])
    days = days.select(*AIR_STORE_COLUMNS, F.when(clash, "contradictory").otherwise("clean").alias("status"))
    write_split(days, f"{folder}/days")
    clean, contradictory = (read_split(raw.sparkSession, f"{folder}/days", s, days.schema) for s in ("clean", "contradictory"))
    keys = contradictory.select(F.col("station_name").alias("_station"), F.col("date").alias("_date"))
    write_parquet(raw.join(keys, (station == F.col("_station")) & (F.col("date") == F.col("_date")), "left_semi"), f"{folder}/contradictory")
    write_parquet(raw.where(station.isNull() | F.col("date").isNull()), f"{folder}/rejected")
    return clean.select(*AIR_STORE_COLUMNS)


def run_clean_readings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return clean_readings(load_readings(spark, root), folder or job_folder(spark, "clean_readings"))


def run_compare_with_store(spark: SparkSession, root: str) -> DataFrame:
    return compare_with_store(load_readings(spark, root), load_store(spark, root))


# Reference SQL (DuckDB) over views named air_readings and air_store.
COMPARE_WITH_STORE_SQL = f"""
with i as (select distinct * from air_readings as r({", ".join(AIR_STORE_COLUMNS)}) where station_name is not null and date is not null),
c as (select i.station_name, i.date, count(*) over (partition by i.station_name, i.date) as versions, s.date is not null as held,
        concat_ws(',', {", ".join(f"case when i.{c} is distinct from s.{c} then '{c}' end" for c in AIR_MEASURES)}) as differ
      from i left join air_store s on s.station_name = i.station_name and s.date = i.date),
t as (select *, case when versions > 1 then 'conflicting' when not held then 'new' when differ = '' then 'unchanged' else 'changed' end as status from c)
select distinct station_name, date, status, case when status = 'changed' then differ end as changed_columns from t"""

CLEAN_READINGS_SQL = f"""
with r as (select date, nullif(trim(station_name, ' '), '') as station_name, {", ".join(
    f"case when not isnan({c}) {f'and {c} >= 0' if c in POLLUTANTS else ''} then {c} end as {c}" for c in AIR_MEASURES)}
  from air_readings as t({", ".join(AIR_STORE_COLUMNS)}))
select {", ".join(c if c in AIR_KEY else f"max({c}) as {c}" for c in AIR_STORE_COLUMNS)} from r
where station_name is not null and date is not null group by station_name, date
having {" and ".join(f"min({c}) is not distinct from max({c})" for c in AIR_MEASURES)}"""
