"""Cut every byte that a long string repeated elsewhere in the corpus covers.

Each string of LENGTH bytes is dealt by its smallest hash of SEED bytes, so equal strings meet. Runs
of neighbouring strings with the same smallest hash form a block, which is named by a hash of its
text. A block found twice is repeated as a whole, and one whose smallest hash occurs nowhere else
isn't repeated at all; this settles most blocks without moving their text.

The rest are compared by building the order of their strings column by column: each round takes one
more symbol of every string, from the last to the first, re-sorts the strings stably by it, and
updates which neighbours agree on all symbols so far. In the end, neighbours that agree are repeats.

A passage that very many texts hold in different surroundings gives as many blocks with one smallest
hash, too many for one task. Their strings are counted by a hash of each instead.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.batches import slices
from aqueduct.llm.stored import discard, stored
from aqueduct.session import job_folder

LENGTH = 400
SEED = 128
#: Strings in a block at most; longer runs, as in periodic text, are cut.
LONGEST = 1024
#: Blocks whose strings are ordered together in one task.
TOGETHER = 1000
#: Blocks with one smallest hash that are ordered at most; the strings of more are counted by hashes.
CROWDED = 4000
#: Hashes of strings of which each has over this share of all strings are joined by a broadcast.
HOT = 0.0001
MIX = np.uint64(0x9E3779B97F4A7C15)
VALUE = np.random.default_rng(8).integers(1, 1 << 63, 256, np.uint64)
FACTOR = 0xD1342543DE82EF95


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MIX
    return values ^ values >> np.uint64(29)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    one = np.ones(1, np.uint64)
    return tuple(np.concatenate([one, np.cumprod(np.full(n, f, np.uint64))]) for f in (FACTOR, pow(FACTOR, -1, 1 << 64)))


def seed_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the SEED bytes from each place on."""
    found, width = VALUE[data], 1
    while width < SEED:
        found = mixed(found[:-width] + MIX * found[width:])
        width *= 2
    return found


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:])


def blocks_of(texts: list[bytes | None]) -> list[list[dict]]:
    """The blocks of each text: first string, number of strings, smallest hash, name of the text.

    ``inner`` tells that the smallest hash occurs twice in the block, which may then repeat itself.
    """
    size = np.array([len(t or b"") for t in texts])
    result: list[list[dict]] = [[] for _ in texts]
    if size.max(initial=0) < LENGTH:
        return result
    data = np.frombuffer(b"".join(t or b"" for t in texts), np.uint8)
    begin = np.cumsum(size) - size
    seeds = seed_hashes(data)
    low = smallest(seeds, LENGTH - SEED + 1)
    count = np.maximum(size - LENGTH + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    low = low[begin[text] + place]
    first = np.flatnonzero(np.concatenate([[True], (low[1:] != low[:-1]) | (text[1:] != text[:-1]) | (place[1:] % LONGEST == 0)]))
    strings = np.diff(first, append=len(low))
    at = begin[text[first]] + place[first]
    power, inverse = _powers(max(1 << 21, 1 << int(len(data)).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUE[data] * power[:len(data)])])
    names = mixed((total[at + strings + LENGTH - 1] - total[at]) * inverse[at] + strings.astype(np.uint64)).view(np.int64)
    for k, (t, p, a, n, h, name) in enumerate(zip(text[first].tolist(), place[first].tolist(), at.tolist(), strings.tolist(), low[first].view(np.int64).tolist(), names.tolist())):
        inner = np.count_nonzero(seeds[a:a + n + LENGTH - SEED] == low[first[k]]) > 1
        result[t].append({"start": p, "n": n, "low": h, "name": name, "inner": inner})
    return result


BLOCKS = pa.list_(pa.struct([("start", pa.int32()), ("n", pa.int32()), ("low", pa.int64()), ("name", pa.int64()), ("inner", pa.bool_())]))


def blocks(text: Column) -> Column:
    @F.arrow_udf("array<struct<start:int,n:int,low:long,name:long,inner:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        parts = [pa.array(blocks_of(part), BLOCKS) for part in slices(texts, 500_000)]
        return pa.concat_arrays(parts) if parts else pa.array([], BLOCKS)

    return find(text)


def cut_out(text: Column, places: Column) -> Column:
    """The text of each block in ``places``, with its names."""
    @F.arrow_udf("array<struct<low:long,name:long,text:binary>>")
    def cut(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        found = []
        for value, each in zip(texts, wanted):
            data = value.as_py().encode()
            found.append([{"low": b["low"], "name": b["name"], "text": data[b["start"]:b["start"] + b["n"] + LENGTH - 1]} for b in each.as_py()])
        return pa.array(found, pa.list_(pa.struct([("low", pa.int64()), ("name", pa.int64()), ("text", pa.binary())])))

    return cut(text, places)


def repeated_strings(texts: list[bytes]) -> np.ndarray:
    """Whether each string of LENGTH bytes of the texts, in their order, is found twice or more.

    Round by round, every string gets the symbol before those it has. ``order`` lists the strings
    sorted by the symbols so far; ``new`` marks those that differ from the one before them. A string
    that agrees with neither neighbour is alone from then on, and leaves the order.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    size = np.array([len(t) for t in texts])
    count = size - LENGTH + 1
    strings = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(np.cumsum(size) - size, count)
    order = strings.astype(np.int32)
    new = np.zeros(len(order), bool)
    for column in range(LENGTH - 1, -1, -1):
        if not len(order):
            break
        symbol = data[order + column]
        kind = np.cumsum(new, dtype=np.int32)  # equal for strings that agree so far
        by = np.argsort(symbol, kind="stable")
        order, symbol, kind = order[by], symbol[by], kind[by]
        new[1:] = (symbol[1:] != symbol[:-1]) | (kind[1:] != kind[:-1])
        new[0] = True
        if column % 4 == 0:
            alone = new & np.append(new[1:], True)
            order, new = order[~alone], new[~alone]
    again = np.zeros(len(data), bool)
    again[order] = True
    return again[strings]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated runs of strings in each block of ``rows`` (low, name, text)."""
    texts = [bytes(t) for t in rows["text"]]
    again = repeated_strings(texts)
    count = np.array([len(t) - LENGTH + 1 for t in texts])
    ends = np.cumsum(count)
    found = []
    for low, name, a, z in zip(rows["low"], rows["name"], ends - count, ends):
        edge = np.flatnonzero(np.diff(np.concatenate([[False], again[a:z], [False]])))
        found += [(low, name, int(x), int(y - x)) for x, y in zip(edge[::2], edge[1::2])]
    return pd.DataFrame(found, columns=["low", "name", "skip", "n"]).astype("int64")


def string_hashes(text: Column) -> Column:
    """A hash of each string of LENGTH bytes of a block's text, in their order."""
    @F.arrow_udf("array<long>")
    def find(texts: pa.Array) -> pa.Array:
        found = []
        for value in texts:
            data = np.frombuffer(value.as_py(), np.uint8)
            power, inverse = _powers(1 << 21)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(VALUE[data] * power[:len(data)])])
            count = len(data) - LENGTH + 1
            found.append(mixed((total[LENGTH:] - total[:count]) * inverse[:count]).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return find(text)


def runs_of(places: Column) -> Column:
    """Runs of neighbouring numbers in an array: the first of each, and how many they are."""
    @F.arrow_udf("array<struct<skip:long,n:long>>")
    def find(values: pa.Array) -> pa.Array:
        found = []
        for value in values:
            each = np.unique(value.as_py())
            first = np.flatnonzero(np.diff(each, prepend=-2) > 1)
            found.append([{"skip": int(s), "n": int(n)} for s, n in zip(each[first], np.diff(first, append=len(each)))])
        return pa.array(found, pa.list_(pa.struct([("skip", pa.int64()), ("n", pa.int64())])))

    return find(places)


def count_strings(cut: DataFrame, folder: str) -> DataFrame:
    """What ``_compare`` finds, for blocks (low, name, text) of which any number may have one smallest hash."""
    strings = stored(cut.select("low", "name", F.posexplode(string_hashes(F.col("text"))).alias("skip", "string")), f"{folder}/strings")
    place = F.struct("name", "skip")  # a block may come twice, if its row does
    again = strings.groupBy("low", "string").agg(F.count("*").alias("places"), (F.min(place) != F.max(place)).alias("again"))
    again = stored(again.where("again").select("low", "string", "places"), f"{folder}/again")
    # At most 1 / HOT hashes are hot, and no other has many strings for one task.
    hot = F.col("places") > HOT * strings.count()
    found = strings.join(F.broadcast(again.where(hot)), ["low", "string"], "left_semi").unionByName(
        strings.join(F.broadcast(again.where(hot)), ["low", "string"], "left_anti").join(again.where(~hot), ["low", "string"], "left_semi"))
    runs = found.groupBy("low", "name").agg(F.collect_set("skip").alias("places"))
    runs = stored(runs.select("low", "name", F.explode(runs_of(F.col("places"))).alias("run")).select("low", "name", "run.*"), f"{folder}/counted")
    discard(cut.sparkSession, f"{folder}/strings")
    return runs


def remove(text: Column, spans: Column) -> Column:
    """What is left of a text without the byte ranges of ``spans``: n_removed, n_spans and kept."""
    @F.arrow_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        removed, runs, kept = [], [], []
        for value, each in zip(texts, ranges):
            data = (value.as_py() or "").encode()
            parts, done, n = [], 0, 0
            for s in sorted(each.as_py() or [], key=lambda s: s["start"]):
                if s["start"] > done or not n:
                    parts.append(data[done:s["start"]])
                    n += 1
                done = max(done, s["end"])
            parts.append(data[done:])
            kept.append(b"".join(parts))
            runs.append(n)
            removed.append(len(data) - len(kept[-1]))
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                          ["n_removed", "n_spans", "kept"])

    return cut(text, spans)


def repeated_spans(docs: DataFrame, key: Column, text_col: str = "text") -> DataFrame:
    """key and spans, the byte ranges that repeated strings cover, for rows that have any.

    ``key`` must tell texts apart; rows with the same key and text count as several places.
    """
    folder = job_folder(docs.sparkSession, "substrings")
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    every = stored(rows.select("key", F.explode(blocks(F.col("text"))).alias("b")).select("key", "b.*"), f"{folder}/blocks")
    # Of each smallest hash that occurs again: whether it stands in blocks with different texts.
    again = every.groupBy("low").agg(F.count("*").alias("places"), (F.min("name") != F.max("name")).alias("differ"), F.max("inner").alias("inner"))
    again = again.where("places > 1 or inner").select("low", (F.col("differ") | F.col("inner")).alias("compare"))
    open_ = stored(every.join(again, "low").select("key", "start", "n", "low", "name", "compare"), f"{folder}/open")
    texts = stored(open_.groupBy("low", "name").agg(F.count("*").alias("places"), F.max("compare").alias("compare"),
                                                    F.min(F.struct("key", "start", "n")).alias("at")), f"{folder}/texts")
    wanted = texts.where("compare").groupBy("at.key").agg(F.collect_list(F.struct("at.start", "at.n", "low", "name")).alias("places"))
    cut = rows.join(wanted, "key").select(F.explode(cut_out(F.col("text"), F.col("places"))).alias("b")).select("b.*")
    buckets = max(1, -(-texts.where("compare").count() // TOGETHER))
    # Fewer than one in CROWDED of the blocks' smallest hashes.
    crowded = stored(texts.where("compare").groupBy("low").count().where(F.col("count") > CROWDED).select("low"), f"{folder}/crowded")
    any_crowded = not crowded.isEmpty()
    if any_crowded:
        cut = stored(cut, f"{folder}/cut")
        counted = count_strings(cut.join(F.broadcast(crowded), "low", "left_semi"), folder)
        cut = cut.join(F.broadcast(crowded), "low", "left_anti")
    runs = stored(cut.groupBy(F.pmod(F.xxhash64("low"), F.lit(buckets)).alias("bucket")).applyInPandas(
        lambda group: _compare(group[["low", "name", "text"]].drop_duplicates(["low", "name"])), "low long, name long, skip long, n long"), f"{folder}/runs")
    if any_crowded:
        runs = runs.unionByName(counted)
    whole = texts.where("places > 1").select("low", "name", F.lit(0).cast("long").alias("skip"), F.lit(None).cast("long").alias("run"))
    part = runs.withColumnRenamed("n", "run").join(texts.where("places = 1").select("low", "name"), ["low", "name"])
    start = F.col("start") + F.col("skip")
    spans = open_.join(whole.unionByName(part), ["low", "name"]).select(
        "key", F.struct(start.alias("start"), (start + F.coalesce("run", "n") + LENGTH - 1).alias("end")).alias("span"))
    return stored(spans.groupBy("key").agg(F.collect_set("span").alias("spans")), f"{folder}/spans")


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, n_bytes, n_removed, n_spans and kept, the bytes that are left.

    Removed is each byte that a string of 400 bytes covers which also starts anywhere else, in the same
    text too. A null text counts as empty; of repeated rows nothing but short texts is left.
    """
    key = F.xxhash64(id_col, text_col)
    spans = repeated_spans(docs, key, text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), key.alias("key")).join(spans, "key", "left")
    found = rows.select(F.col("id").alias(id_col), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        remove(F.col("text"), F.col("spans")).alias("cut"))
    return found.select(id_col, "n_bytes", "cut.*")
