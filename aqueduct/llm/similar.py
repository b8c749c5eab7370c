"""Join texts whose sets of word runs are alike, through a matrix of tokens and groups.

The tokens of a text are the hashes of its runs of five words. Texts with equal sets are one class.
Most classes share too few tokens with any other to be like one, and drop out by counting the tokens
that no other class has. The rest are partitioned into groups of similar classes, and a matrix tells
which tokens a group's members have between them. A class is compared with a group's members only if
its overlap with the group's token union is large enough for a link. No step caps what a class is
compared with; the result is that of comparing all pairs, up to clashes of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.batches import slices
from aqueduct.llm.stored import discard, stored
from aqueduct.operators.components import connected_components
from aqueduct.session import job_folder

RUN = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Members of a group, and classes that are compared with it, that one task takes together.
GROUP = 200
#: Tokens that such a part has at most, unless one class has more; comparing takes some 80 bytes for each.
GROUP_TOKENS = 400_000
#: Texts whose tokens a task finds at once; those of more would fill an executor's memory.
BATCH = 1000
#: Lets Spark drop most texts that aren't candidates by a Bloom filter before it shuffles them to the join.
SIEVE = {f"spark.sql.optimizer.runtime.bloomFilter.{name}": value for name, value in {
    "enabled": "true", "applicationSideScanSizeThreshold": "0", "creationSideThreshold": "1t",
    "expectedNumItems": "4000000", "numBits": "33554432"}.items()}
MIX = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.array([b == 32 or 9 <= b <= 13 for b in range(256)])
_random = np.random.default_rng(5)
VALUE = _random.integers(1, 1 << 63, 256, np.uint64)
VALUE[65:91] = VALUE[97:123]  # A to Z count as lower case
POWER = np.cumprod(np.full(1 << 12, _random.integers(1, 1 << 62, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MIX
    return values ^ values >> np.uint64(29)


def token_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """The sorted tokens of each text; a text of fewer than five words has one, of all its words."""
    data = np.frombuffer(b" " + b" ".join(t or b"" for t in texts) + b" ", np.uint8)
    space = SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    bounds = np.searchsorted(start, np.cumsum([1] + [len(t or b"") + 1 for t in texts]))
    if len(start):
        place = np.arange(len(data)) - np.repeat(np.concatenate([[0], start]), np.diff(np.concatenate([[0], start, [len(data)]])))
        words = mixed(np.add.reduceat(np.where(space, np.uint64(0), VALUE[data] * POWER[place % len(POWER)] + (place >> 12).astype(np.uint64)), start))
        runs = np.zeros(max(len(words) - RUN + 1, 0), np.uint64)
        for k in range(RUN):
            runs = mixed(runs + words[k:k + len(runs)])
    for a, z in zip(bounds[:-1], bounds[1:]):
        if z - a >= RUN:
            yield np.unique(runs[a:z - RUN + 1])
        elif z > a:
            token = np.array([z - a], np.uint64)
            for word in words[a:z]:
                token = mixed(token + word)
            yield token
        else:
            yield np.zeros(0, np.uint64)


def class_of(tokens: np.ndarray) -> int | None:
    """A hash of a whole set; None for the empty one."""
    if not len(tokens):
        return None
    parts = np.bitwise_xor.reduce(mixed(tokens + MIX), keepdims=True) + tokens.sum(keepdims=True) + np.array([len(tokens)], np.uint64)
    return int(mixed(parts).view(np.int64)[0])


def needed(n):
    """The fewest tokens that a set of ``n`` shares with one that it links to."""
    return -(-n * PERCENT // 100)


def extra(n):
    """By how many tokens the sent part of a set exceeds the shortest that shares one with every link."""
    return np.maximum(1, n // 10)


def sketched(text: Column) -> Column:
    """Of a text's token set: n, a hash of the whole, and the smallest tokens, enough for ``may_link``."""
    @F.arrow_udf("n long, class long, low array<long>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, classes, low = [], [], []
        for part in slices(texts):
            for tokens in token_sets(part):
                n = len(tokens)
                sizes.append(n)
                classes.append(class_of(tokens))
                low.append(tokens[:n - needed(n) + extra(n)].view(np.int64) if n else np.zeros(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, low)]), pa.int32()), pa.array(np.concatenate([*low, np.zeros(0, np.int64)])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), lists], ["n", "class", "low"])

    return sketch(text)


def all_tokens(text: Column) -> Column:
    """The class of a text's token set, and the tokens.

    It counts as nondeterministic, so that Spark doesn't move it below a join, where it would run on all texts.
    """
    @F.arrow_udf("class long, tokens array<long>")
    def find(texts: pa.Array) -> pa.Array:
        found = [tokens for part in slices(texts) for tokens in token_sets(part)]
        return pa.StructArray.from_arrays([pa.array(map(class_of, found), pa.int64()),
                                           pa.array([t.view(np.int64) for t in found], pa.list_(pa.int64()))], ["class", "tokens"])

    return find.asNondeterministic()(text)


def own_tokens(rows: DataFrame, tokens: str, folder: str) -> DataFrame:
    """For each class, how many of its ``tokens`` no other class has; classes without any are left out.

    Odd and even tokens are counted one after the other, so that the disks hold half of them at a time.
    """
    counts = []
    for half in 0, 1:
        one = rows.select("class", F.explode(tokens).alias("token")).where(F.col("token").bitwiseAND(F.lit(1)) == half)
        held = one.groupBy("token").agg(F.min("class").alias("class"), F.max("class").alias("last"))
        own = held.where(F.col("class") == F.col("last")).groupBy("class").agg(F.count("*").alias("own"))
        counts.append(stored(own, f"{folder}/own_{tokens}_{half}"))
    return counts[0].union(counts[1]).groupBy("class").agg(F.sum("own").alias("own"))


def linked(tokens: list[np.ndarray], compared: np.ndarray) -> np.ndarray:
    """Pairs of places whose sets link; ``compared`` marks queries.

    Queries are compared with the other sets, if there are any of both, else all with all.
    """
    size = np.array([len(t) for t in tokens])
    every = np.concatenate(tokens)
    owner = np.repeat(np.arange(len(tokens)), size)
    _, column, count = np.unique(every, return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    both = np.zeros((len(tokens), len(tokens)), np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, z = np.searchsorted(column, [low, low + width])
        part = np.zeros((len(tokens), width), np.float32)
        part[owner[a:z], column[a:z] - low] = 1
        both += part @ part.T
    union = size[:, None] + size[None, :] - both
    links = np.triu(100 * both >= PERCENT * union, 1)
    if compared.any() and not compared.all():
        links &= compared[:, None] != compared[None, :]
    return np.argwhere(links)


def _components_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The smallest class that links lead to, for each class of a part's rows (class, tokens) that isn't it."""
    rows = rows.sort_values("class")
    root = np.arange(len(rows))
    for a, b in linked([np.asarray(t, np.int64) for t in rows["tokens"]], np.zeros(len(rows), bool)):
        if root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root[root == high] = low
    names = rows["class"].to_numpy()
    moved = root != np.arange(len(rows))
    return pd.DataFrame({"class": names[moved], "component": names[root[moved]]})


def _links_of_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The components of the queries that link to a member, among a part's rows (component, group, tokens, query)."""
    query = rows["query"].to_numpy(bool)
    tokens = [np.asarray(t, np.int64) for t in rows["tokens"]]
    # Only classes that the group's token union can hold a partner of are compared.
    union = np.unique(np.concatenate([t for t, q in zip(tokens, query) if not q]))
    opens = np.array([not q or np.isin(t, union, assume_unique=True).sum() >= needed(len(t)) for t, q in zip(tokens, query)])
    rows, query, tokens = rows[opens], query[opens], [t for t, o in zip(tokens, opens) if o]
    if not query.any():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    places = np.unique(linked(tokens, query))
    found = rows.iloc[places[query[places]]]
    return pd.DataFrame({"a": found["component"], "b": found["group"]}).drop_duplicates()


def _parts(n: Column) -> Column:
    """Into how many parts to cut a group of classes that have ``n`` tokens each."""
    return F.ceil(F.greatest(F.count("*") / GROUP, F.sum(n) / GROUP_TOKENS)).cast("int")


def _split(rows: DataFrame, key: str) -> DataFrame:
    """Adds ``part``, by which each value of ``key`` is cut into parts of about GROUP rows, and ``parts``."""
    parts = rows.groupBy(key).agg(_parts(F.size("tokens")).alias("parts"), F.min("class").alias("first"))
    return rows.join(parts, key).withColumn("part", F.pmod(F.xxhash64("class"), "parts").cast("int"))


def components_in_groups(sets: DataFrame) -> DataFrame:
    """Components of classes with the same smallest token, which similar classes mostly have.

    A component is named by its smallest class, which has no row. A large group is cut into parts that all
    hold its smallest class. No other class is in two parts, so a part's components are named alike in all.
    """
    rows = _split(sets.withColumn("key", F.array_min("tokens")), "key")
    first = rows.where(F.col("class") == F.col("first")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.where(F.col("class") != F.col("first")).unionByName(first).select("key", "part", "class", "tokens")
    return rows.groupBy("key", "part").applyInPandas(_components_of_part, "class long, component long")


def links_across_groups(sets: DataFrame, known: DataFrame) -> DataFrame:
    """The remaining links, between the components (a, b) of ``known`` (class, component) and classes that it lacks.

    Connected classes form groups. Tokens are ordered by the number of components that have them: two
    linked classes share one of the first n - needed(n) + 1 in that order, so only these are looked up. And
    the first that they share has so many tokens after it in both that their sizes allow a link.
    """
    grouped = sets.join(known, "class", "left").withColumn("component", F.coalesce("component", "class"))
    grouped = _split(grouped, "component").select("class", "tokens", "component", "part")
    spread = grouped.select("component", F.explode("tokens").alias("token")).distinct()
    spread = spread.groupBy("token").agg(F.count("*").alias("components")).where("components > 1")
    # A class's tokens that only its own component has come first in the order and lead nowhere.
    listed = grouped.select("class", F.explode("tokens").alias("token")).join(spread, "token").groupBy("class").agg(
        F.sort_array(F.collect_list(F.struct("components", "token"))).alias("shared"))
    listed = listed.join(grouped.select("class", "component", "part", F.size("tokens").alias("n")), "class")
    short = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1 - (F.col("n") - F.size("shared"))
    looked = listed.where(short > 0).select("class", "component", "part", "n", F.size("shared").alias("left"),
                                            F.posexplode(F.slice("shared", F.lit(1), short.cast("int"))).alias("place", "cell"))
    looked = looked.select("class", "component", "part", "n", (F.col("left") - F.col("place")).alias("left"), F.col("cell.token").alias("token"))
    matrix = looked.groupBy("token", F.col("component").alias("group"), F.col("part").alias("group_part")).agg(
        F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.max("left").alias("most_left"))
    # The tokens from this one on are all that a class and a member can share; a link needs 75 of 175 of both sizes.
    enough = ((100 + PERCENT) * F.least("left", "most_left") >= PERCENT * (F.col("n") + F.col("least_n"))) & (100 * F.col("most_n") >= PERCENT * F.col("n"))
    # Each pair of a class and a group once, from the side of the larger component number.
    pairs = looked.join(matrix, "token").where((F.col("component") > F.col("group")) & enough).select("class", "component", "n", "group", "group_part").distinct()
    loads = pairs.groupBy("group", "group_part").agg(_parts(F.col("n")).alias("loads"))
    queries = pairs.join(loads, ["group", "group_part"]).withColumn("load", F.pmod(F.xxhash64("class"), "loads").cast("int"))
    queries = queries.join(sets, "class").select("group", "group_part", "load", "component", "tokens", F.lit(True).alias("query"))
    members = grouped.select(F.col("component").alias("group"), F.col("part").alias("group_part"), "component", "tokens").join(loads, ["group", "group_part"])
    members = members.select("group", "group_part", F.explode(F.sequence(F.lit(0), F.col("loads") - 1)).alias("load"), "component", "tokens", F.lit(False).alias("query"))
    return queries.unionByName(members).groupBy("group", "group_part", "load").applyInPandas(_links_of_part, "a long, b long")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_shingles and component_id.

    Two documents link when their sets of five-word runs have a Jaccard similarity of 0.75 or more; the
    component is named by the smallest id that links lead to. A text without words has no tokens and
    links with nothing. Rows with the same text, or the same id, stay apart rows.
    """
    folder = job_folder(docs.sparkSession, "similar")
    sketches = stored(docs.select(F.col(id_col).alias("id"), sketched(F.col(text_col)).alias("s")).select("id", "s.*"), f"{folder}/sketches", BATCH)
    classes = sketches.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    # Of the tokens sent, a class shares at least as many as the smaller of its own and its partner's extra.
    sent = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + F.greatest(F.lit(1), F.floor(F.col("n") / 10))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * PERCENT / 100) / 10))
    shared = classes.join(own_tokens(sketches, "low", folder), "class", "left").select(
        "class", "id", (sent - F.coalesce("own", F.lit(0))).alias("shared"), least.alias("least"))
    open_ = stored(shared, f"{folder}/shared").where("shared >= least").select("class", "id")
    sketches = stored(sketches.select("id", "n", "class"), f"{folder}/classes")
    discard(docs.sparkSession, f"{folder}/sketches")
    classes = sketches.where("n > 0").groupBy("class").agg(F.min("id").alias("id"), F.first("n").alias("n"))
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    sets = texts.join(open_, F.xxhash64("text_id") == F.xxhash64("id")).select("class", all_tokens(F.col("text")).alias("set"))
    # An id, which may be null, may stand on rows with other texts too, and on many with the same.
    sets = sets.where(F.col("set.class") == F.col("class")).select("class", "set.tokens").dropDuplicates(["class"])
    return _joined(sketches, classes, stored(sets, f"{folder}/sets", BATCH, SIEVE), folder, id_col)


def _joined(sketches: DataFrame, classes: DataFrame, sets: DataFrame, folder: str, id_col: str) -> DataFrame:
    sets = sets.join(own_tokens(sets, "tokens", folder), "class", "left").where(
        F.size("tokens") - F.coalesce("own", F.lit(0)) >= F.ceil(F.size("tokens") * PERCENT / 100)).select("class", "tokens")
    sets = stored(sets, f"{folder}/open")
    discard(sketches.sparkSession, f"{folder}/sets")
    near = stored(components_in_groups(sets), f"{folder}/groups")
    joined = connected_components(stored(links_across_groups(sets, near), f"{folder}/links")).toDF("class", "joined")
    # A class either has a row in near, or may itself name a component that others join.
    found = near.join(joined.withColumnRenamed("class", "component"), "component", "left").select("class", F.coalesce("joined", "component").alias("component"))
    found = found.union(joined)
    named = classes.select("class", "id").join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    return sketches.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "class").join(named, "class", "left").select(
        id_col, "n_shingles", F.coalesce("component_id", id_col).alias("component_id"))
