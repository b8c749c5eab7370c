"""Readings beside a host's response times, whatever slices of time the work is cut into."""

import pytest

from aqueduct.operators.timespans import latest_within
from aqueduct.plans import host_state
from tests.conftest import data_path
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder, minutes", [("sf0.001", 60), ("sf0.001", 7000), ("odd", 60)])
def test_state_equals_the_reference(spark, folder, minutes):
    root = data_path(folder)
    records = spark.read.parquet(f"{root}/metric_records.parquet")
    assert_same_rows(host_state.state_at_response(records.union(records), slice_minutes=minutes), host_state.STATE_AT_RESPONSE_SQL, root, ["metric_records"])


@pytest.mark.parametrize("length", [1, 3, 10, 100])
def test_latest_values_equal_a_plain_search(spark, length):
    rows = [("a", t, (t * 7) % 5 if t % 3 else None, t if t % 11 == 0 else None) for t in range(-20, 60, 2)] + [("a", 4, 9, None), ("b", 5, None, None)]
    found = latest_within(spark.createDataFrame(rows, "k string, t long, x long, y long"), "k", "t", ["x", "y"], 10, length)

    def known(key, time, place):
        return max(((r[1], r[place]) for r in rows if r[0] == key and time - 10 <= r[1] <= time and r[place] is not None), default=(0, None))[1]

    assert {tuple(r) for r in found.collect()} == {(k, t, known(k, t, 2), known(k, t, 3)) for k, t, _, _ in rows}
    assert found.count() == len({r[:2] for r in rows})


def test_a_reach_of_very_many_slices_carries_one_row_a_slice(spark):
    rows = [("a", 0, 1), ("a", 5, None), ("a", 10**10, None), ("a", 10**12, None), ("a", None, 7), (None, 3, 8), (None, 4, None)]
    found = latest_within(spark.createDataFrame(rows, "k string, t long, x long"), "k", "t", ["x"], 10**11, 1)
    assert {tuple(r) for r in found.collect()} == {("a", 0, 1), ("a", 5, 1), ("a", 10**10, 1), ("a", 10**12, None), ("a", None, None), (None, 3, 8), (None, 4, None)}
