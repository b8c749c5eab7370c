"""Which book ids are editions of one work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators.components import connected_components
from aqueduct.plans.books import load_books


def group_editions(wide: DataFrame) -> DataFrame:
    """Each distinct book_id with work_id, the smallest id of its work, and entries, the work's number of ids.

    Ids with the same title and author belong to one work, and so do all that a chain of such ids connects.
    Case and repeated or outer spaces of a title don't matter. A row without a title or an author connects
    nothing, and rows without a book_id are left out.
    """
    title = F.regexp_replace(F.trim(F.lower("title")), " +", " ")
    named = wide.where(F.col("book_id").isNotNull()).select("book_id", title.alias("title"), "author_id")
    named = named.where((F.col("title") != "") & (F.trim("author_id") != "")).distinct()
    # Each id is linked to the smallest with its title and author, which connects them without pairing them all.
    first = named.groupBy("title", "author_id").agg(F.min("book_id").alias("b"))
    works = connected_components(named.join(first, ["title", "author_id"]).select(F.col("book_id").alias("a"), "b"))
    ids = wide.where(F.col("book_id").isNotNull()).select("book_id").distinct().join(works.withColumnRenamed("node", "book_id"), "book_id", "left")
    ids = ids.select("book_id", F.coalesce("component", "book_id").alias("work_id"))
    return ids.join(ids.groupBy("work_id").agg(F.count("*").alias("entries")), "work_id").select("book_id", "work_id", "entries")


def run_group_editions(spark: SparkSession, root: str) -> DataFrame:
    return group_editions(load_books(spark, root))


# Reference SQL (DuckDB) over a view named book_wide.
GROUP_EDITIONS_SQL = """
with recursive t as (select distinct book_id, regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') as title, author_id
                     from book_wide where book_id is not null),
e as (select distinct a.book_id as x, b.book_id as y from t a join t b on a.title = b.title and a.author_id = b.author_id
      where a.title <> '' and trim(a.author_id, ' ') <> ''),
r as (select distinct book_id as x, book_id as y from t union select r.x, e.y from r join e on r.y = e.x)
select x as book_id, min(y) as work_id, count(*) as entries from r group by x"""
