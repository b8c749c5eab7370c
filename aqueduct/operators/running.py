"""Running totals over a whole table in one order, spread over all tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.session import checkpoint_root


def running_totals(rows: DataFrame, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with a column for each of ``totals``: its sum over this row and all before it in ``order``.

    The rows are dealt out by ranges of the order. A range's rows start from the sums of the ranges
    before it, of which there are no more than shuffle partitions. ``order`` must tell rows apart: rows
    that are equal in it lie in one range, and any of them may come first. A null adds nothing.
    """
    checkpoint_root(rows.sparkSession)
    own = {name: f"_own_{name}" for name in totals}
    ranged = rows.withColumns({own[name]: value for name, value in totals.items()}).repartitionByRange(*order)
    # The ranges come from a sample, so they are written down: a task run again must find the same ones.
    ranged = ranged.withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_sum{c}") for c in own.values()])
    starts = sums.select("_range", *[F.sum(f"_sum{c}").over(before).alias(f"_start{c}") for c in own.values()])
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(F.broadcast(starts), "_range")  # a row for each range
    return joined.select(*rows.columns, *[
        (F.coalesce(F.sum(c).over(inside), F.lit(0)) + F.coalesce(f"_start{c}", F.lit(0))).alias(name) for name, c in own.items()])
