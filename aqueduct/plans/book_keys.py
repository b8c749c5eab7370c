"""Book, author and sale tables with true keys, made from one wide sales table that contradicts itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators.ranking import commonest_per_key
from aqueduct.plans.books import load_books, normalized_sales
from aqueduct.session import job_folder
from aqueduct.sinks.files import write_parquet

BOOK_VALUES = ["title", "genre", "publish_date", "author_id"]


def normalize_with_keys(wide: DataFrame, folder: str) -> DataFrame:
    """Write the tables ``books``, ``authors`` and ``sales`` into ``folder``, and return books with their author's name.

    Repeated rows count once. A book takes the title, genre, date and author found together on most of its
    rows, an author the commonest name, so each id has one row and a join of sales to books keeps every
    sale. What wasn't chosen is held in ``books_not_chosen`` and ``authors_not_chosen`` with its number of
    rows, and rows without a book id in ``rows_without_book``. Each table replaces an earlier one.
    """
    spark = wide.sparkSession

    def written(table: DataFrame, name: str) -> DataFrame:
        write_parquet(table, f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    rows = written(wide.distinct(), "distinct_rows")
    written(rows.where("book_id is null"), "rows_without_book")
    written(normalized_sales(rows.where("book_id is not null")), "sales")
    tables = {}
    for name, key, values in [("books", "book_id", BOOK_VALUES), ("authors", "author_id", ["author_name"])]:
        versions = written(commonest_per_key(rows, key, values), f"{name}_versions")
        tables[name] = written(versions.where("chosen").select(key, *values), name)
        written(versions.where("not chosen").drop("chosen"), f"{name}_not_chosen")
    return tables["books"].join(tables["authors"], "author_id", "left").select("book_id", *BOOK_VALUES, "author_name")


def run_normalize_with_keys(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return normalize_with_keys(load_books(spark, root), folder or job_folder(spark, "keyed_books"))


# Reference SQL (DuckDB) over a view named book_wide.
NORMALIZE_WITH_KEYS_SQL = """
with w as (select distinct * from book_wide),
b as (select book_id, title, genre, publish_date, author_id, row_number() over (partition by book_id order by count(*) desc,
        title nulls first, genre nulls first, publish_date nulls first, author_id nulls first) as place
      from w where book_id is not null group by 1, 2, 3, 4, 5),
a as (select author_id, author_name, row_number() over (partition by author_id order by count(*) desc, author_name nulls first) as place
      from w where author_id is not null group by 1, 2)
select b.book_id, title, genre, publish_date, b.author_id, author_name
from b left join a on a.author_id = b.author_id and a.place = 1 where b.place = 1"""
