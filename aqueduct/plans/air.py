"""Air quality: load daily readings into a keyed store, then profile and summarize the store.

The incoming CSV carries 16 columns under its source's header names; the store uses its own
names, given by position. The store holds one row per (station_name, date). Reports average the
three pollutants (no2, o3, pm10) over non-null values; null grouping values form their own group
and names compare exactly, case and spaces counting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aqueduct import tables
from aqueduct.functions.columns import day_number
from aqueduct.operators.aggregate import grouped_means, profile
from aqueduct.operators.quality import column_quality, repeated_keys
from aqueduct.operators.quantiles import grouped_quantiles
from aqueduct.operators.ranking import top_n
from aqueduct.operators.upsert import keyed_upsert, one_row_per_key, split_null_keys
from aqueduct.schemas import AIR_KEY, AIR_MEASURES, AIR_STORE_COLUMNS, POLLUTANTS
from aqueduct.session import job_folder
from aqueduct.sinks.cassandra import write_cassandra
from aqueduct.sinks.files import write_parquet
from aqueduct.sources.cassandra import read_cassandra
from aqueduct.sources.files import read_csv_inferred


def load_store(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, tables.AIR_STORE)


def load_readings(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, tables.AIR_READINGS)


# ---- incoming readings ------------------------------------------------------------------------

def rename_positional(df: DataFrame, names: list[str] = AIR_STORE_COLUMNS) -> DataFrame:
    """Give the columns ``names`` by position; any other column count raises ``ValueError``."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``rows``, every row counted, repeated and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def readings_quality_report(readings: DataFrame) -> DataFrame:
    """Per input column: rows, nulls, negatives (double columns only) and repeated_rows."""
    return column_quality(readings)


def conflicting_readings(readings: DataFrame, station: str = "station",
                         day: str = "reading_date") -> DataFrame:
    """Station-day keys arriving in more than one row, and whether the copies disagree."""
    keyed = readings.where(F.col(station).isNotNull() & F.col(day).isNotNull())
    return repeated_keys(keyed, [station, day]).select(
        station, day, "copies", "versions", (F.col("versions") > 1).alias("conflicting"))


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The incoming CSV with a header row, column types inferred."""
    return read_csv_inferred(spark, path)


@dataclass
class StoreLoad:
    """What a load produces: the input profile, rejected rows and the store after the load."""
    profile: DataFrame
    rejected: DataFrame
    store: DataFrame


def load_into_store(readings: DataFrame, store: DataFrame) -> StoreLoad:
    """Profile the input, rename its 16 columns by position, keep rows with a null key apart,
    and upsert the rest into the store keyed by (station_name, date).

    A key present in the input takes one input row whole (the smallest, a fixed tie-break);
    other keys keep their stored row. Values are copied unchanged, -999.0 sensor codes included.
    To write the result to Cassandra, append the upsert rows with
    :func:`aqueduct.sinks.cassandra.write_cassandra`: Cassandra appends are keyed upserts.
    """
    stats = profile(readings, [f.name for f in readings.schema.fields
                               if isinstance(f.dataType, T.NumericType)])
    renamed = rename_positional(readings)
    updates, rejected = split_null_keys(renamed, AIR_KEY)
    return StoreLoad(profile=stats, rejected=rejected,
                     store=keyed_upsert(store.select(*AIR_STORE_COLUMNS), updates, AIR_KEY))


def load_csv_into_cassandra(spark: SparkSession, csv_path: str, keyspace: str,
                            table: str) -> StoreLoad:
    """The load job against Cassandra: read the CSV with inferred types, profile it, rename its
    columns, keep null keys apart and append one row per key; Cassandra makes the append an
    upsert on (station_name, date). Returns the profile and rejects; ``store`` is the table
    as read back through the connector."""
    readings = read_readings_csv(spark, csv_path)
    stats = profile(readings, [f.name for f in readings.schema.fields
                               if isinstance(f.dataType, T.NumericType)])
    updates, rejected = split_null_keys(rename_positional(readings), AIR_KEY)
    write_cassandra(one_row_per_key(updates, AIR_KEY), keyspace, table)
    return StoreLoad(profile=stats, rejected=rejected,
                     store=read_cassandra(spark, keyspace, table))


def reports_from_cassandra(spark: SparkSession, keyspace: str, table: str) -> StoreReports:
    """The store profile and pollutant reports over a store kept in Cassandra."""
    return profile_and_report(read_cassandra(spark, keyspace, table))


# ---- store reports ------------------------------------------------------------------------------

def store_profile(store: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, min and max of each of the 14 numeric store columns."""
    return profile(store, AIR_MEASURES)


def avg_by_station(store: DataFrame) -> DataFrame:
    return grouped_means(store, ["station_name"], POLLUTANTS)


def avg_by_location(store: DataFrame) -> DataFrame:
    """Per exact (latitude, longitude): coordinates are neither rounded nor binned."""
    return grouped_means(store, ["latitude", "longitude"], POLLUTANTS)


def avg_by_station_vegetation(store: DataFrame) -> DataFrame:
    return grouped_means(store, ["station_name", "vegitation_high"], POLLUTANTS)


_REPORT_SETS = {
    "station": ["station_name"],
    "location": ["latitude", "longitude"],
    "station_vegetation": ["station_name", "vegitation_high"],
}


def store_reports(store: DataFrame) -> DataFrame:
    """The three pollutant reports stacked, labelled by ``report``.

    Computed as one aggregation over grouping sets: a single scan and a single shuffle serve all
    three groupings; ``grouping`` flags tell a report's own null group from a column that is
    outside the report.
    """
    cols = ["station_name", "latitude", "longitude", "vegitation_high"]
    sets = [[F.col(c) for c in s] for s in _REPORT_SETS.values()]
    agg = store.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        *[F.grouping(c).alias(f"_g_{c}") for c in cols],
        *[F.avg(p).alias(f"avg_{p}") for p in POLLUTANTS])
    label = None
    for name, s in _REPORT_SETS.items():
        matches = F.lit(True)
        for c in cols:
            matches = matches & (F.col(f"_g_{c}") == (0 if c in s else 1))
        label = (F.when(matches, F.lit(name)) if label is None
                 else label.when(matches, F.lit(name)))
    return agg.select(label.alias("report"), *cols, *[f"avg_{p}" for p in POLLUTANTS])


@dataclass
class StoreReports:
    profile: DataFrame
    reports: DataFrame


def profile_and_report(store: DataFrame) -> StoreReports:
    """The store profile and the three stacked pollutant reports."""
    return StoreReports(profile=store_profile(store), reports=store_reports(store))


def monthly_station_means(store: DataFrame) -> DataFrame:
    """Pollutant means and row counts per station and calendar month (first day of month)."""
    return (store.withColumn("month", F.trunc("date", "month"))
            .groupBy("station_name", "month")
            .agg(F.count(F.lit(1)).alias("readings"),
                 *[F.avg(p).alias(f"avg_{p}") for p in POLLUTANTS]))


def top_stations_by_no2(store: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` named stations with the highest mean no2, ties by name."""
    means = (store.where(F.col("station_name").isNotNull())
             .groupBy("station_name").agg(F.avg("no2").alias("avg_no2"))
             .where(F.col("avg_no2").isNotNull()))
    return top_n(means, [F.col("avg_no2").desc(), F.col("station_name").asc()], n).select(
        "rank", "station_name", "avg_no2")


def pm10_exceedance_days(store: DataFrame, limit: float = 50.0) -> DataFrame:
    """Per station and year: days with a pm10 value, and days above ``limit``."""
    return (store.groupBy("station_name", F.year("date").alias("year"))
            .agg(F.count("pm10").alias("days_measured"),
                 F.count(F.when(F.col("pm10") > F.lit(limit), 1)).alias("days_over")))


def rolling_7day_no2(store: DataFrame, days: int = 7) -> DataFrame:
    """Per station and day, mean no2 over the ``days`` calendar days ending that day.

    A range frame over the day number skips absent days instead of counting them. The store
    holds one row per station and day, so a station's window partition is bounded by the
    calendar span, however many stations the store holds.
    """
    frame = (Window.partitionBy("station_name").orderBy(day_number("date"))
             .rangeBetween(-(days - 1), 0))
    return (store.where(F.col("station_name").isNotNull())
            .select("station_name", "date", F.avg("no2").over(frame).alias("avg_no2_7d"),
                    F.count("no2").over(frame).alias("days_used")))


def rollup_station_year(store: DataFrame) -> DataFrame:
    """Pollutant means by (station, year), per station, and overall; ``level`` 2, 1 and 0."""
    agg = (store.withColumn("year", F.year("date")).rollup("station_name", "year")
           .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("readings"),
                *[F.avg(p).alias(f"avg_{p}") for p in POLLUTANTS]))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "station_name", "year", "readings",
                      *[f"avg_{p}" for p in POLLUTANTS])


def pollutant_quantiles_approx(store: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of each pollutant per station, one row per pair."""
    long = store.select("station_name", F.inline(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.col(p).alias("value")) for p in POLLUTANTS])))
    return grouped_quantiles(long, ["station_name", "pollutant"], "value",
                             {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy)


def monthly_completeness(store: DataFrame) -> DataFrame:
    """Per named station and calendar month: the days in the month, the days with a stored
    reading and with a pm10 value, and the share of days reported. Shows sensor outages."""
    month = F.trunc("date", "month")
    per_month = (store.where(F.col("station_name").isNotNull())
                 .groupBy("station_name", month.alias("month"))
                 .agg(F.count_distinct("date").alias("days_reported"),
                      F.count_distinct(F.when(F.col("pm10").isNotNull(), F.col("date")))
                      .alias("days_with_pm10")))
    days = F.dayofmonth(F.last_day("month"))
    return per_month.select("station_name", "month", days.alias("days_in_month"),
                            "days_reported", "days_with_pm10",
                            (F.col("days_reported") / days).alias("completeness"))


def export_parquet(store: DataFrame, path: str) -> None:
    """Export the whole store to a Parquet folder, replacing what the folder held."""
    write_parquet(store, path, mode="overwrite")


# ---- jobs over a folder of tables -----------------------------------------------------------

def run_profile(spark: SparkSession, root: str) -> DataFrame:
    return store_profile(load_store(spark, root))


def run_avg_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Mean no2, o3 and pm10 per station_name over the store."""
    return avg_by_station(load_store(spark, root))


def run_avg_by_location(spark: SparkSession, root: str) -> DataFrame:
    return avg_by_location(load_store(spark, root))


def run_avg_by_station_vegetation(spark: SparkSession, root: str) -> DataFrame:
    """Mean no2, o3 and pm10 per (station_name, vegitation_high) over the store."""
    return avg_by_station_vegetation(load_store(spark, root))


def run_rename_positional(spark: SparkSession, root: str) -> DataFrame:
    return rename_positional(load_readings(spark, root))


def run_readings_row_count(spark: SparkSession, root: str) -> DataFrame:
    """The number of incoming readings, repeated and all-null rows included."""
    return row_count(load_readings(spark, root))


def run_store_export_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Export the store to a new folder and return what the folder holds."""
    path = f"{job_folder(spark, 'air_store_export')}/air_store"
    export_parquet(load_store(spark, root), path)
    return spark.read.parquet(path)


def run_monthly_station_means(spark: SparkSession, root: str) -> DataFrame:
    return monthly_station_means(load_store(spark, root))


def run_top_stations_by_no2(spark: SparkSession, root: str) -> DataFrame:
    return top_stations_by_no2(load_store(spark, root))


def run_pm10_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    return pm10_exceedance_days(load_store(spark, root))


def run_rolling_7day_no2(spark: SparkSession, root: str) -> DataFrame:
    return rolling_7day_no2(load_store(spark, root))


def run_rollup_station_year(spark: SparkSession, root: str) -> DataFrame:
    return rollup_station_year(load_store(spark, root))


def run_pollutant_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return pollutant_quantiles_approx(load_store(spark, root))


def run_monthly_completeness(spark: SparkSession, root: str) -> DataFrame:
    return monthly_completeness(load_store(spark, root))


def run_readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return readings_quality_report(load_readings(spark, root))


def run_conflicting_readings(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_readings(load_readings(spark, root))


def run_csv_to_store(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load the incoming readings into the store; returns the store after the load.

    The profile of the input and the rejected rows are written as ``profile`` and ``rejected`` to
    ``folder``, or to a new folder in the session's shared one.
    """
    loaded = load_into_store(load_readings(spark, root), load_store(spark, root))
    folder = folder or job_folder(spark, "air_load")
    write_parquet(loaded.profile, f"{folder}/profile")
    write_parquet(loaded.rejected, f"{folder}/rejected")
    return loaded.store


def run_store_reports(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The store's grouped averages; its profile is written as ``profile`` to ``folder`` or a new one."""
    made = profile_and_report(load_store(spark, root))
    write_parquet(made.profile, f"{folder or job_folder(spark, 'air_reports')}/profile")
    return made.reports


# ---- reference SQL (DuckDB) over views named air_store and air_readings ----------------------

_MEANS = ", ".join(f"avg({p}) as avg_{p}" for p in POLLUTANTS)

PROFILE_SQL = " union all ".join(
    f"select '{c}' as column_name, count({c}) as count, avg({c}) as mean, "
    f"stddev_samp({c}) as stddev, min({c}) as min, max({c}) as max from air_store"
    for c in AIR_MEASURES)
AVG_BY_STATION_SQL = f"select station_name, {_MEANS} from air_store group by 1"
AVG_BY_LOCATION_SQL = f"select latitude, longitude, {_MEANS} from air_store group by 1, 2"
AVG_BY_STATION_VEGETATION_SQL = (
    f"select station_name, vegitation_high, {_MEANS} from air_store group by 1, 2")
RENAME_POSITIONAL_SQL = "select * from air_readings"
READINGS_ROW_COUNT_SQL = "select count(*) as rows from air_readings"
STORE_EXPORT_SQL = "select * from air_store"
READ_CSV_INFERRED_SQL = "select * from air_readings"
MONTHLY_STATION_MEANS_SQL = f"""
select station_name, cast(date_trunc('month', date) as date) as month, count(*) as readings,
       {_MEANS}
from air_store group by 1, 2"""
TOP_STATIONS_BY_NO2_SQL = """
select cast(row_number() over (order by avg_no2 desc, station_name) as int) as rank,
       station_name, avg_no2
from (select station_name, avg(no2) as avg_no2 from air_store
      where station_name is not null group by 1 having count(no2) > 0)
order by avg_no2 desc, station_name limit 10"""
PM10_EXCEEDANCE_DAYS_SQL = """
select station_name, cast(year(date) as int) as year, count(pm10) as days_measured,
       count(*) filter (where pm10 > 50.0) as days_over
from air_store group by 1, 2"""
ROLLING_7DAY_NO2_SQL = """
select station_name, date,
       avg(no2) over w as avg_no2_7d, count(no2) over w as days_used
from air_store where station_name is not null
window w as (partition by station_name order by date
             range between interval 6 days preceding and current row)"""
ROLLUP_STATION_YEAR_SQL = f"""
select cast(2 - grouping(station_name) - grouping(year(date)) as int) as level, station_name,
       cast(year(date) as int) as year, count(*) as readings, {_MEANS}
from air_store group by rollup (station_name, year(date))"""
_READING_COLUMNS = [
    ("reading_date", False), ("no2_ugm3", True), ("o3_ugm3", True), ("pm10_ugm3", True),
    ("lat", True), ("lon", True), ("station", False), ("wind_u10", True), ("wind_v10", True),
    ("dewpoint_2m", True), ("temp_2m", True), ("lai_high", True), ("lai_low", True),
    ("soil_temp_l1", True), ("precip_mm", True), ("rel_humidity", True),
]
READINGS_QUALITY_REPORT_SQL = "with d as (select count(*) as n from (select distinct * from " \
    "air_readings)) " + " union all ".join(
        f"select '{c}' as column_name, count(*) as rows, count(*) - count({c}) as nulls, "
        + (f"count(*) filter (where {c} < 0)" if numeric else "cast(null as bigint)")
        + " as negatives, count(*) - (select n from d) as repeated_rows from air_readings"
        for c, numeric in _READING_COLUMNS)
CONFLICTING_READINGS_SQL = """
with k as (select * from air_readings where station is not null and reading_date is not null),
raw as (select station, reading_date, count(*) as copies from k group by 1, 2
        having count(*) > 1),
v as (select station, reading_date, count(*) as versions
      from (select distinct * from k) group by 1, 2)
select raw.station, raw.reading_date, copies, versions, versions > 1 as conflicting
from raw join v using (station, reading_date)"""
_RENAMED = ", ".join(f"{src} as {dst}" for (src, _), dst in zip(_READING_COLUMNS,
                                                                AIR_STORE_COLUMNS))
_TIE_BREAK = ", ".join(f"{c} nulls first" for c in AIR_STORE_COLUMNS if c not in AIR_KEY)
CSV_TO_STORE_SQL = f"""
with u as (select {_RENAMED} from air_readings
           where station is not null and reading_date is not null),
w as (select distinct on (station_name, date) * from u
      order by station_name, date, {_TIE_BREAK})
select * from air_store s
where not exists (select 1 from w where w.station_name = s.station_name and w.date = s.date)
union all select * from w"""
STORE_REPORTS_SQL = f"""
select 'station' as report, station_name, cast(null as double) as latitude,
       cast(null as double) as longitude, cast(null as double) as vegitation_high, {_MEANS}
from air_store group by station_name
union all
select 'location', null, latitude, longitude, null, {_MEANS}
from air_store group by latitude, longitude
union all
select 'station_vegetation', station_name, null, null, vegitation_high, {_MEANS}
from air_store group by station_name, vegitation_high"""
MONTHLY_COMPLETENESS_SQL = """
select station_name, month, day(last_day(month)) as days_in_month, days_reported,
       days_with_pm10, days_reported / day(last_day(month)) as completeness
from (select station_name, cast(date_trunc('month', date) as date) as month,
             count(distinct date) as days_reported,
             count(distinct case when pm10 is not null then date end) as days_with_pm10
      from air_store where station_name is not null group by 1, 2)"""
