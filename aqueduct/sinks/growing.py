"""Parquet stores that grow load by load, split by columns into folders of few, large files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.operators.aggregate import distinct_keys
from aqueduct.streaming.runner import path_exists


def in_few_files(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` dealt out so that a write split by ``by`` gives each folder a file, and more only where it is large."""
    return rows.sparkSession.sql(f"select /*+ rebalance({', '.join(f'`{c}`' for c in by)}) */ * from {{rows}}", rows=rows)


def read_store(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A store with the columns of ``like``; without rows if nothing has been written yet."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns) if path_exists(spark, path) else like.limit(0)


def add_new_rows(rows: DataFrame, path: str, by: str) -> None:
    """Add the distinct ``rows`` that the store at ``path`` doesn't hold yet, split by the column ``by``.

    Rows compare whole, nulls equal. Earlier rows stay as they are, and only folders for values of ``by``
    that occur are read. Loading rows again adds nothing, so a load that broke off can simply be repeated.
    ``by`` must have few values, such as days, and none of them null.
    """
    rows = rows.distinct()
    if path_exists(rows.sparkSession, path):
        values = [v for (v,) in distinct_keys(rows, by).collect()]
        held = read_store(rows.sparkSession, path, rows).where(F.col(by).isin(values)).alias("held")
        same = F.lit(True)
        for c in rows.columns:
            same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}"))
        rows = rows.alias("new").join(held, same, "left_anti")
    in_few_files(rows, [by]).write.mode("append").partitionBy(by).parquet(path)
