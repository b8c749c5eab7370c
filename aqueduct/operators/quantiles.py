"""Approximate percentiles per group from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def grouped_quantiles(df: DataFrame, keys: list[str], value: str, fractions: dict[str, float],
                      accuracy: int = 10_000, count: str = "n") -> DataFrame:
    """Per group: the exact non-null count and approximate percentiles of ``value``.

    ``percentile_approx`` builds a quantile summary per group in each task and merges them, so
    its rank error is about n / accuracy and no group is ever sorted in one task.
    """
    names = list(fractions)
    q = F.percentile_approx(value, [fractions[k] for k in names], accuracy)
    agg = (df.where(F.col(value).isNotNull())
           .groupBy(*keys).agg(F.count(value).alias(count), q.alias("_q")))
    return agg.select(*keys, count, *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
