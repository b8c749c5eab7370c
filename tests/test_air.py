import pytest

from aqueduct.plans import air, stations
from tests.conftest import data_path
from tests.oracle import assert_same_rows

STORE = [
    (air.run_profile, air.PROFILE_SQL),
    (air.run_avg_by_station, air.AVG_BY_STATION_SQL),
    (air.run_avg_by_location, air.AVG_BY_LOCATION_SQL),
    (air.run_avg_by_station_vegetation, air.AVG_BY_STATION_VEGETATION_SQL),
    (air.run_store_export_parquet, air.STORE_EXPORT_SQL),
    (air.run_monthly_station_means, air.MONTHLY_STATION_MEANS_SQL),
    (air.run_top_stations_by_no2, air.TOP_STATIONS_BY_NO2_SQL),
    (air.run_pm10_exceedance_days, air.PM10_EXCEEDANCE_DAYS_SQL),
    (air.run_rolling_7day_no2, air.ROLLING_7DAY_NO2_SQL),
    (air.run_rollup_station_year, air.ROLLUP_STATION_YEAR_SQL),
    (air.run_store_reports, air.STORE_REPORTS_SQL),
    (air.run_monthly_completeness, air.MONTHLY_COMPLETENESS_SQL),
    (stations.run_no2_against_neighbours, stations.NO2_AGAINST_NEIGHBOURS_SQL),
    (stations.run_daily_series_filled, stations.DAILY_SERIES_FILLED_SQL),
]
READINGS = [
    (air.run_rename_positional, air.RENAME_POSITIONAL_SQL),
    (air.run_readings_row_count, air.READINGS_ROW_COUNT_SQL),
    (air.run_readings_quality_report, air.READINGS_QUALITY_REPORT_SQL),
    (air.run_conflicting_readings, air.CONFLICTING_READINGS_SQL),
]
BOTH = [(air.run_csv_to_store, air.CSV_TO_STORE_SQL)]
CASES = STORE + READINGS + BOTH


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, ["air_store", "air_readings"])
