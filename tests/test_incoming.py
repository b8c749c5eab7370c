"""Incoming readings are cleaned once and for all, and no row gets lost on the way."""

import pytest

from aqueduct.plans import incoming
from tests.conftest import data_path
from tests.oracle import assert_same_rows, normalized


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_readings_are_cleaned(spark, scratch, folder):
    root = data_path(folder)
    clean = incoming.run_clean_readings(spark, root, scratch)
    assert_same_rows(clean, incoming.CLEAN_READINGS_SQL, root, ["air_readings"])
    assert normalized(map(tuple, incoming.clean_readings(clean, f"{scratch}/again").collect())) == normalized(map(tuple, clean.collect()))
    raw = spark.read.parquet(f"{root}/air_readings.parquet").toDF(*clean.columns)
    apart = spark.read.parquet(f"{scratch}/contradictory").union(spark.read.parquet(f"{scratch}/rejected"))
    assert apart.exceptAll(raw).count() == 0
    left = raw.exceptAll(apart).selectExpr("trim(station_name) as station_name", "date").distinct()
    assert normalized(map(tuple, left.collect())) == normalized(map(tuple, clean.select("station_name", "date").collect()))
