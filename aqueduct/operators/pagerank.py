"""PageRank over an undirected bipartite graph, solved with DataFrame joins.

Left and right ids are numbered apart, so a left id and a right id with the same text stay apart.
Every edge is walked both ways; the teleport is uniform over all nodes, and every node has an edge,
so no rank mass dangles and the scores sum to 1.

Edges are held as lists of neighbours, one for each node, dealt out by node once and cached. A walk
joins them with the scores, gives each neighbour its share, and sums the shares by neighbour, with
map-side partial sums, so a hub target costs one partial row per task. When some node is a hub, whose
edges exceed an even share of one partition (and a minimum count), its list is cut into ``partitions``
parts by neighbour and only its score row is replicated once per part, so the join stays exact and no
task holds a hub's whole list. The right nodes' table is written after every iteration, which keeps the
plan flat and lets the loop resume from the last iteration if an executor is lost.

Convergence. Putting the left nodes' equations into those of the right nodes leaves a linear system for
the right nodes alone, score - damping^2 * (walk to the left and back) = constant. It is symmetric and
positive definite once each score is divided by the root of the node's degree, so the conjugate gradient
method solves it, with one walk to the left and back for each iteration. At a damping of 0.85 this
takes some 20 iterations at most, also on graphs whose parts hardly mix, where a power iteration
takes over 100.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.session import job_folder

EDGES_PER_PARTITION = 500_000


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _neighbours(edges: DataFrame, side: str, other: str, hubs: list[int], partitions: int) -> DataFrame:
    """Lists of neighbours, cached: node, deg and to; with hubs also part, by which their lists are cut."""
    rows = edges.select(F.col(side).alias("node"), F.col(f"{side}_deg").alias("deg"), F.col(other).alias("to"))
    keys = ["node", "deg"]
    if hubs:
        rows = rows.withColumn("part", F.when(F.col("node").isin(hubs), F.pmod(F.hash("to"), F.lit(partitions))).otherwise(0))
        keys.append("part")
    return (rows.repartition(partitions, *[k for k in keys if k != "deg"]).groupBy(*keys)
            .agg(F.collect_list("to").alias("to")).persist(StorageLevel.MEMORY_AND_DISK))


def _walk(scores: DataFrame, value: Column, lists: DataFrame, hubs: list[int], partitions: int) -> DataFrame:
    """Deals each node's ``value`` out evenly to its neighbours: node and the sum it gets."""
    sources, keys = scores.select("node", value.alias("value")), ["node"]
    if hubs:
        parts = F.when(F.col("node").isin(hubs), F.sequence(F.lit(0), F.lit(partitions - 1))).otherwise(F.array(F.lit(0)))
        sources, keys = sources.withColumn("part", F.explode(parts)), ["node", "part"]
    return (lists.join(sources, keys).select(F.explode("to").alias("node"), (F.col("value") / F.col("deg")).alias("share"))
            .groupBy("node").agg(F.sum("share").alias("got")))


def bipartite_pagerank(pairs: DataFrame, left: str, right: str, damping: float = 0.85,
                       tolerance: float = 1e-10, max_iterations: int = 500,
                       partitions: int | None = None, min_hub_edges: int = 1_000_000) -> DataFrame:
    """Scores of all nodes: columns side (0 for ``left``, 1 for ``right``), id, score.

    Iterates until another walk over all edges would change the scores by less than ``tolerance`` (L1),
    and raises an error if ``max_iterations`` don't get there.
    A node is a hub, and its list of edges is cut, when it has more edges than both an even
    share of one partition and ``min_hub_edges``.
    """
    spark = pairs.sparkSession
    folder = job_folder(spark, "pagerank")
    # Shuffle files of a step go when it is written, not when the driver happens to collect garbage.
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    before = {name: spark.conf.get(name, None) for name in (*settings, "spark.sql.shuffle.partitions")}
    cached = []
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = _written(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull())
                         .select(F.col(left).cast("string").alias("l"), F.col(right).cast("string").alias("r")).distinct(), f"{folder}/links")
        # Written once, as the numbers depend on the order of rows.
        lefts, rights = (_written(links.groupBy(F.col(side).alias("id")).agg(F.count(F.lit(1)).alias("deg"))
                                  .withColumn("node", F.monotonically_increasing_id()), f"{folder}/{side}") for side in "lr")
        n_left, (n_right, n_edges) = lefts.count(), rights.agg(F.count(F.lit(1)), F.sum("deg")).first()
        if not n_right:
            return rights.select(F.lit(1).alias("side"), "id", F.lit(None).cast("double").alias("score"))
        if not partitions:
            # About EDGES_PER_PARTITION edges per task, and a task for each core at least.
            partitions = max(spark.sparkContext.defaultParallelism, math.ceil(n_edges / EDGES_PER_PARTITION))
        # The loop's own aggregations and joins use the same partition count as the lists.
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        # There are fewer hubs than partitions.
        hub_degree = max(1.0, n_edges / partitions, float(min_hub_edges))
        left_hubs, right_hubs = ([row["node"] for row in nodes.where(F.col("deg") > hub_degree).select("node").collect()] for nodes in (lefts, rights))
        edges = _written(links.join(lefts.select(F.col("id").alias("l"), F.col("node").alias("left"), F.col("deg").alias("left_deg")), "l")
                         .join(rights.select(F.col("id").alias("r"), F.col("node").alias("right"), F.col("deg").alias("right_deg")), "r")
                         .drop("l", "r"), f"{folder}/edges")
        of_left = _neighbours(edges, "left", "right", left_hubs, partitions)
        of_right = _neighbours(edges, "right", "left", right_hubs, partitions)
        cached += [of_left, of_right]

        def to_left(scores: DataFrame, value: Column) -> DataFrame:
            return _walk(scores, value, of_right, right_hubs, partitions)

        def to_right(scores: DataFrame, value: Column) -> DataFrame:
            return _walk(scores, value, of_left, left_hubs, partitions).withColumnRenamed("got", "back")

        teleport = (1.0 - damping) / (n_left + n_right)
        # ``rest`` is by how much a walk to the left and back would still change the score.
        state = _written(rights.join(to_right(lefts, F.lit(teleport)), "node").select(
            "node", "deg", F.lit(0.0).alias("score"), (teleport + damping * F.col("back")).alias("rest"), F.lit(0.0).alias("way")), f"{folder}/0")
        square = F.sum(F.col("rest") * F.col("rest") / F.col("deg"))
        size, turn = state.agg(square).first()[0], 0.0
        for k in range(1, max_iterations + 1):
            ahead = state.withColumn("way", F.col("rest") + turn * F.col("way"))
            back = to_right(to_left(ahead, F.col("way")), F.col("got"))
            step = _written(ahead.join(back, "node").select("node", "deg", "score", "rest", "way", (
                F.col("way") - damping * damping * F.col("back")).alias("drop")), f"{folder}/{k}")
            length = size / step.agg(F.sum(F.col("way") * F.col("drop") / F.col("deg"))).first()[0]
            state = step.select("node", "deg", (F.col("score") + length * F.col("way")).alias("score"),
                                (F.col("rest") - length * F.col("drop")).alias("rest"), "way")
            new_size, change = state.agg(square, F.sum(F.abs("rest"))).first()
            if change < tolerance:
                found = _written(to_left(state, F.col("score")), f"{folder}/found")
                return lefts.join(found, "node").select(F.lit(0).alias("side"), "id", (teleport + damping * F.col("got")).alias("score")).unionByName(
                    rights.join(state, "node").select(F.lit(1).alias("side"), "id", "score"))
            size, turn = new_size, new_size / size
        raise RuntimeError(f"scores still change by {tolerance} or more after {max_iterations} iterations")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
        for lists in cached:
            lists.unpersist()
