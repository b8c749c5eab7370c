"""Recommend items from what users with similar activity acted on, without comparing users or items in pairs.

For each of several hashes of items, users whose smallest hash is the same form a neighbourhood. Two
users meet in one as often as their sets of items overlap, and never without a common item. A
neighbourhood counts its members' items once, for all of them.

Rows are dealt out by their keys before they are aggregated. A task that scans or joins may give any
number of them, nearly all with different keys, and would hold each in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.operators.running import running_totals
from aqueduct.session import checkpoint_root


def _first(rows: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("item"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def recommend(acts: DataFrame, user: str, item: str, n: int = 10, hashes: int = 8, common: int = 50) -> DataFrame:
    """Per user, ``n`` items without a row of theirs: user, rank, item and score. Rows with a null in either don't count.

    An item scores by the share of the user's neighbours that acted on it, over ``hashes`` neighbourhoods,
    each of which suggests its ``common`` most frequent items. Where that gives too few, the items with the
    most users follow, with scores below 0; a user gets fewer than ``n`` only if no more items are left.
    """
    checkpoint_root(acts.sparkSession)
    seen = acts.where(F.col(user).isNotNull() & F.col(item).isNotNull()).select(F.col(user).alias("user"), F.col(item).alias("item"))
    seen = seen.repartition("user", "item").distinct().checkpoint()
    smallest = seen.groupBy("user").agg(F.count("*").alias("held"), *[F.min(F.xxhash64("item", F.lit(k))).alias(f"h{k}") for k in range(hashes)])
    places = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("h")) for k in range(hashes)])
    users = smallest.select("user", "held", F.explode(places).alias("place")).checkpoint()
    sizes = users.groupBy("place").agg(F.count("*").alias("users"))
    liked = seen.join(users, "user").select("place", "item").repartition("place", "item").groupBy("place", "item").agg(F.count("*").alias("score"))
    liked = _first(liked, ["place"], common).join(sizes, "place").select("place", "item", (F.col("score") / F.col("users") / hashes).alias("score"))
    near = users.join(liked, "place").select("user", "item", "score").repartition("user", "item").groupBy("user", "item").agg(F.sum("score").alias("score"))
    near = near.join(seen, ["user", "item"], "left_anti")
    near = _first(near, ["user"], n).drop("rank").checkpoint()

    # Of the first 2 * n + held items by users, at most held are the user's own and n are suggested already.
    popular = running_totals(seen.groupBy("item").agg(F.count("*").alias("users")), [F.desc("users"), F.asc("item")], {"place": F.lit(1)}).select("item", "place")
    found = near.groupBy("user").agg(F.count("*").alias("found"))
    short = smallest.join(found, "user", "left").where(F.coalesce("found", F.lit(0)) < n)
    short = short.select("user", F.explode(F.sequence(F.lit(1), F.col("held") + 2 * n)).alias("place")).join(popular, "place")
    filled = short.join(seen, ["user", "item"], "left_anti").join(near, ["user", "item"], "left_anti").select("user", "item", (-F.col("place")).cast("double").alias("score"))
    return _first(near.unionByName(filled), ["user"], n).select(F.col("user").alias(user), F.col("rank").cast("int").alias("rank"), F.col("item").alias(item), "score")
