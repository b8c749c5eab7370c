"""Grouped measures, column profiles and keyed totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.functions.columns import line_revenue


def grouped_means(df: DataFrame, keys: list[str], measures: list[str],
                  prefix: str = "avg_") -> DataFrame:
    """Mean of each measure per group, over non-null values; a null key forms its own group.

    One shuffle, with map-side partial aggregation, so a hot key costs one partial row per task.
    """
    return df.groupBy(*keys).agg(*[F.avg(m).alias(f"{prefix}{m}") for m in measures])


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each column, one row each.

    All statistics come from one global aggregation over one scan; the single result row is then
    turned into one row per column. ``stddev`` is null below two values; mean, min and max are
    null when the column has no values. Typed counterpart of ``DataFrame.describe``.
    """
    stats = []
    for c in columns:
        x = F.col(c).cast("double")
        stats += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                  F.stddev_samp(x).alias(f"{c}__stddev"), F.min(x).alias(f"{c}__min"),
                  F.max(x).alias(f"{c}__max")]
    wide = df.agg(*stats)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__count`").alias("count"),
                 F.col(f"`{c}__mean`").alias("mean"), F.col(f"`{c}__stddev`").alias("stddev"),
                 F.col(f"`{c}__min`").alias("min"), F.col(f"`{c}__max`").alias("max"))
        for c in columns])
    return wide.select(F.inline(rows))


def sales_totals(quantity: str = "quantity", price: str = "price") -> list[Column]:
    """total_quantity (sum of non-null quantity) and total_sales (sum of quantity times price
    where both are non-null, exact in cents); each null when no row contributes."""
    return [F.sum(quantity).alias("total_quantity"),
            F.sum(line_revenue(quantity, price)).alias("total_sales")]


def project(df: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns, in order; the scan then reads only those columns."""
    return df.select(*columns)


def filter_by_key(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose ``key`` equals ``value``, compared exactly; pushed down to the scan."""
    return df.where(F.col(key) == F.lit(value))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The distinct values of ``key``, as a table (not collected)."""
    return df.select(key).distinct()


def distinct_projection(df: DataFrame, columns: list[str]) -> DataFrame:
    """The distinct rows of a projection; whole rows compare, nulls equal."""
    return project(df, columns).distinct()


def versions_per_key(df: DataFrame, key: list[str], attributes: list[str]) -> DataFrame:
    """Per key: ``versions``, the distinct attribute combinations (nulls equal), and ``rows``.

    Two aggregations instead of a distinct count, so that null attributes count as a version.
    """
    combos = df.groupBy(*key, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    return combos.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"),
                                    F.sum("_n").alias("rows"))
