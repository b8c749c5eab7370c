"""Deal records into shards of nearly equal size by ranges of a sort key.

A sample of keys, drawn with a chance in proportion to each record's size, gives splitters: the
quantiles of the sample cut the keys into ranges of nearly equal size. A range that comes out
overfull, as under one very common key, is cut further by a hash of the record. Exact sums over the
ranges then place each record in the order of all bytes, and its place there gives its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys drawn; a bound on what the Spark driver gets, whatever the input.
SAMPLE = 4096
#: Ranges that the splitters make. More of them means less work in each, not other shards.
RANGES = 256
#: A range is overfull with more than so many times the mean number of rows, and then cut further.
OVERFULL = 2


def draw_splitters(records: DataFrame, ranges: int = RANGES, sample: int = SAMPLE) -> list:
    """Keys that cut ``records`` (key, size, tie) into ranges of nearly equal size.

    Of all rows, those with the smallest -ln(u) / size are drawn, where u is a hash of the row between
    0 and 1: a draw weighted by size, without replacement, and the same in every run.
    """
    chance = (F.shiftrightunsigned(F.xxhash64("tie", F.lit(1)), 11) + 1) / F.lit(2.0**53)
    drawn = (records.where(F.col("key").isNotNull()).select("key", (-F.log(chance) / F.col("size")).alias("order"))
             .orderBy("order").limit(sample).collect())
    keys = sorted(row["key"] for row in drawn)
    return sorted({keys[len(keys) * k // ranges] for k in range(1, ranges)}) if keys else []


def shard_by_size(docs: DataFrame, key: Column, size: Column, shards: int = 16, carry: tuple[Column, ...] = ()) -> DataFrame:
    """The ``carry`` columns of each row with its size, shard and slot, the gapless place in the shard.

    Rows are laid out by ``key`` (nulls first, ties by a hash of all carried columns), and the shard is
    that in which a row's first byte falls when all bytes are cut into ``shards`` equal parts. So two
    shards differ by less than two of the largest records. ``size`` must be positive. Repeated rows stay.
    """
    names = [f"c{k}" for k in range(len(carry))]
    records = docs.select(*(c.alias(n) for c, n in zip(carry, names)), key.alias("key"), size.cast("long").alias("size"))
    records = records.withColumn("tie", F.xxhash64("key", "size", *names))
    splitters = draw_splitters(records)
    place = F.lit(0)
    if splitters:  # how many splitters are at or below the key
        cuts = F.array(*map(F.lit, splitters))
        place = F.when(F.col("key").isNull(), 0).otherwise(F.aggregate(cuts, F.lit(0), lambda n, cut: n + (cut <= F.col("key")).cast("int")))
    records = records.withColumn("range", place)
    return _laid_out(records, names, [docs.select(c).columns[0] for c in carry], shards)


def _laid_out(records: DataFrame, names: list[str], titles: list[str], shards: int) -> DataFrame:
    counts = records.groupBy("range").agg(F.count("*").alias("n"))
    # At most RANGES rows: one for each range.
    mean = F.avg("n").over(Window.partitionBy())
    cuts = counts.select("range", F.greatest(F.lit(1), F.ceil(F.col("n") / (mean * OVERFULL))).alias("cuts"))
    records = records.join(F.broadcast(cuts), "range").withColumn("cut", F.pmod(F.col("tie"), F.col("cuts")))
    within = Window.partitionBy("range", "cut").orderBy(F.col("key").asc_nulls_first(), "tie", *names)
    rows = records.select("*", F.row_number().over(within).alias("row"),
                          (F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("before"))
    # One row for each part of a range: a few hundred, as the cuts of all ranges together are bounded too.
    parts = records.groupBy("range", "cut").agg(F.count("*").alias("n"), F.sum("size").alias("bytes"))
    ahead = Window.orderBy("range", "cut").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("range", "cut", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("rows_ahead"),
                         F.coalesce(F.sum("bytes").over(ahead), F.lit(0)).alias("bytes_ahead"),
                         F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    placed = rows.join(F.broadcast(parts), ["range", "cut"]).select(
        *names, "size", (F.col("rows_ahead") + F.col("row") - 1).alias("row"),
        F.expr(f"cast((2 * (bytes_ahead + before) + size) * {shards} div (2 * all_bytes) as int)").alias("shard"))
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))  # one row for each shard
    return placed.join(F.broadcast(first), "shard").select(
        *(F.col(n).alias(t) for n, t in zip(names, titles)), "size", "shard", (F.col("row") - F.col("first")).alias("slot"))
