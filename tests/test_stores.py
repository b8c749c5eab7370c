"""Stores that grow: loading again adds nothing, and later input adds its own rows only."""

import os

import pytest

from aqueduct.plans import books, stores
from aqueduct.sinks.keyed import write_history_by_key
from tests.conftest import data_path
from tests.oracle import assert_same_rows, normalized


def files_in(folder):
    return sorted(os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_log_parts_add_up_to_the_whole_log(spark, scratch, folder):
    root = data_path(folder)
    logs = spark.read.parquet(f"{root}/user_logs.parquet")
    first = logs.where("user_id is null or user_id < 'u0000000050' or action is null")
    stores.load_daily_store(first, scratch)
    before = files_in(f"{scratch}/days")
    assert_same_rows(stores.load_daily_store(logs, scratch), stores.LOAD_DAILY_STORE_SQL, root, ["user_logs"])
    assert set(before) <= set(files_in(f"{scratch}/days"))
    held = files_in(scratch)
    for again in logs, first, logs.limit(0):
        assert_same_rows(stores.load_daily_store(again, scratch), stores.LOAD_DAILY_STORE_SQL, root, ["user_logs"])
    assert files_in(scratch) == held
    bad = spark.read.parquet(f"{scratch}/rejected").select("user_id", "timestamp", "action", "item_id", "reason")
    from aqueduct.plans.logs import QUARANTINE_BAD_ROWS_SQL
    assert_same_rows(bad, f"select distinct * from ({QUARANTINE_BAD_ROWS_SQL})", root, ["user_logs"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_landed_file_is_taken_in_once(spark, scratch, folder):
    root = data_path(folder)
    records = spark.read.parquet(f"{root}/metric_records.parquet")
    landed = f"{scratch}/landed"
    write_history_by_key(records.repartition(12), 0, "metricName", landed)
    for _ in range(2):
        assert_same_rows(stores.compact_metric_files(spark, landed, scratch), stores.COMPACT_METRIC_FILES_SQL, root, ["metric_records"])
    store = files_in(f"{scratch}/store")
    assert len(store) == len({os.path.dirname(f) for f in store})
    write_history_by_key(records, 1, "metricName", landed)
    for d, _, names in os.walk(landed):  # files that landed late may look old
        for f in names if "batch_id=1" in d else []:
            os.utime(os.path.join(d, f), (1_000_000_000, 1_000_000_000))
    twice = normalized(map(tuple, stores.compact_metric_files(spark, landed, scratch).collect()))
    assert len(twice) == 2 * records.count()
    assert_same_rows(stores.compact_metric_files(spark, landed, scratch), f"{stores.COMPACT_METRIC_FILES_SQL} union all {stores.COMPACT_METRIC_FILES_SQL}", root, ["metric_records"])


def test_book_tables_are_written_under_their_names(spark, scratch):
    root = data_path("sf0.001")
    for job, name in [(books.run_normalized_books, "normalized_books"), (books.run_normalized_authors, "normalized_authors"), (books.run_normalized_sales, "normalized_sales"),
                      (books.run_sales_by_title, "sales_by_book_title"), (books.run_sales_by_author, "sales_by_author_name"), (books.run_sales_by_month, "sales_by_month")]:
        want = normalized(map(tuple, job(spark, root, scratch).collect()))
        assert normalized(map(tuple, spark.read.parquet(f"{scratch}/{name}").collect())) == want
