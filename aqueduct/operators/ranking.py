"""Top-n selection with a dense 1..n rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must break ties), numbered 1..n.

    ``orderBy(...).limit(n)`` plans as a per-task top-n followed by one merge of at most
    n rows per task, so only the n winners reach the single ranking partition.
    """
    winners = df.orderBy(*order).limit(n)
    return winners.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def commonest_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The distinct ``values`` of each non-null ``key`` with their number of ``rows``; ``chosen`` marks the commonest.

    Ties go to the smallest values, compared column by column, nulls first. Rows are counted before keys
    meet, so a key on very many rows sends each task only its distinct values.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key, *values).agg(F.count("*").alias("rows"))
    place = F.struct((-F.col("rows")).alias("rows"), *values)
    best = counts.groupBy(key).agg(F.min(place).alias("_best"))
    return counts.join(best, key).select(key, *values, "rows", place.eqNullSafe(F.col("_best")).alias("chosen"))
