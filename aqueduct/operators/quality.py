"""Data-quality checks: null and negative counts, exact repeats, keys arriving more than once.

Each check first collapses exact repeated rows into distinct rows with a multiplicity ``_n``
(one aggregation with map-side combine, so even a row repeated millions of times costs one
partial row per task), then aggregates those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct whole rows (nulls equal) with their number of copies in ``_n``."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))


def column_quality(df: DataFrame) -> DataFrame:
    """One row per column: rows, nulls, negatives (numeric columns only, else null) and
    repeated_rows (row count minus distinct row count, the same on every row)."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}
    counted = with_multiplicity(df)
    n = F.col("_n")
    aggs = [F.sum(n).alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for c in df.columns:
        col = F.col(f"`{c}`")
        aggs.append(F.sum(F.when(col.isNull(), n).otherwise(0)).alias(f"{c}__nulls"))
        if c in numeric:
            aggs.append(F.sum(F.when(col < 0, n).otherwise(0)).alias(f"{c}__negatives"))
    wide = counted.agg(*aggs)
    rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    repeated = rows - F.col("_distinct")
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), rows.alias("rows"),
                 F.coalesce(F.col(f"`{c}__nulls`"), F.lit(0)).cast("bigint").alias("nulls"),
                 (F.coalesce(F.col(f"`{c}__negatives`"), F.lit(0)) if c in numeric
                  else F.lit(None)).cast("bigint").alias("negatives"),
                 repeated.alias("repeated_rows"))
        for c in df.columns])
    return wide.select(F.inline(entries))


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys occurring in more than one row: ``copies`` (rows) and ``versions`` (distinct whole
    rows, nulls equal)."""
    per_key = with_multiplicity(df).groupBy(*key).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1)
