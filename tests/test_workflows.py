import os

from pyspark.sql import functions as F

from aqueduct.operators.caching import kept_on_disk
from aqueduct.plans import air, books
from aqueduct.sinks.files import write_csv
from tests.conftest import data_path


def test_normalization_writes_six_tables_through_jdbc(spark, monkeypatch):
    root = data_path("sf0.001")
    source = spark.read.parquet(f"{root}/book_wide.parquet")
    written = {}
    monkeypatch.setattr(books, "read_jdbc", lambda spark_, url, table, props, **kw: source)
    monkeypatch.setattr(books, "write_jdbc",
                        lambda df, url, name, props: written.__setitem__(name, df.count()))
    names = books.normalize_database_table(spark, "jdbc:test", "book_wide")
    assert set(names) == set(written) == set(books.NORMALIZED_TABLES)
    assert written["normalized_sales"] == books.normalized_sales(source).count()
    assert not source.storageLevel.useMemory


def test_reports_start_from_the_distinct_rows_already_found(spark):
    # Made-up sale lines with nulls, a repeated row, a reused sale id and a book with two genres.
    book = spark.createDataFrame(
        [(1, 7, "T", "g", 1, "A", "2024-01-05", 2, "1.50"), (1, 7, "T", "g", 1, "A", "2024-01-05", 2, "1.50"),
         (1, 7, "T", "h", 2, "A", "2024-02-05", 1, "1.50"), (None, None, "U", None, None, None, None, None, "9.00"),
         (2, 8, None, "g", 2, "B", None, 3, "2.00")],
        "sale_id int, book_id int, title string, genre string, author_id int, author_name string, day string, quantity int, cents string",
    ).selectExpr("*", "cast(day as date) as sale_date", "cast(null as date) as publish_date", "cast(cents as decimal(10,2)) as price")
    rows, plans = {}, {}

    def write(df, name):
        plans[name] = df._jdf.queryExecution().withCachedData().toString()
        rows[name] = sorted(map(str, df.collect()))

    books.normalize_and_report(book, write)
    assert rows == {name: sorted(map(str, build(book).collect())) for name, build in books.NORMALIZED_TABLES.items()}
    assert "Deduplicate" in books.normalized_sales(book)._jdf.queryExecution().withCachedData().toString()
    assert not any("Deduplicate" in plan for plan in (plans["sales_by_book_title"], plans["sales_by_month"]))


def test_a_small_table_kept_on_disk_is_not_cut_into_all_shuffle_partitions(spark):
    kept = kept_on_disk(spark.range(50).selectExpr("id % 7 as k").distinct())
    assert kept.count() == 7 and kept.rdd.getNumPartitions() == 1
    kept.unpersist()


def test_csv_load_appends_one_row_per_key_to_cassandra(spark, monkeypatch, scratch):
    root = data_path("odd")
    readings = spark.read.parquet(f"{root}/air_readings.parquet")
    csv_path = os.path.join(scratch, "readings")
    write_csv(readings, csv_path, header=True)
    appended = {}
    monkeypatch.setattr(air, "write_cassandra",
                        lambda df, keyspace, table: appended.__setitem__("df", df))
    monkeypatch.setattr(air, "read_cassandra", lambda spark_, keyspace, table: appended["df"])
    load = air.load_csv_into_cassandra(spark, csv_path, "air", "readings")
    rows = appended["df"]
    keyed = readings.where(F.col("station").isNotNull() & F.col("reading_date").isNotNull())
    assert rows.count() == keyed.select("station", "reading_date").distinct().count()
    assert rows.groupBy("station_name", "date").count().where("count > 1").count() == 0
    assert load.rejected.count() == readings.count() - keyed.count()
    assert load.profile.count() == 14
