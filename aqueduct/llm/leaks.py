"""Find passages of a benchmark in training texts, edited copies included.

Runs of three words of the test items are seeds. Each seed leads from a text to the items that it may
hold, and where. Places around which too few of an item's words stand for the score asked for are left
out. At the others, a Smith-Waterman alignment of the item's words with the text's gives the score:
matching words count for, changed, missing and added ones against a copy.

Items are taken in blocks of bounded size. Each block is sent to the tasks that read the texts, so no
text is shuffled however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.batches import plain_words

SEED = 3
#: Text of the items that are sent out together.
BLOCK_BYTES = 4_000_000
#: Words of a text whose seeds are looked up together.
STRETCH = 1000
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5


class Items:
    """The items of a block and their seeds; a seed's number is its place among all sorted seeds."""

    def __init__(self, texts: tuple[str, ...]):
        self.words = [plain_words(text) for text in texts]
        names: dict[bytes, int] = {}
        self.coded = [np.array([names.setdefault(w, len(names)) for w in words], np.int64) for words in self.words]
        self.names = names
        self.length = np.array([len(words) for words in self.words], np.int64)
        self.all_words = np.concatenate([np.zeros(0, np.int64), *self.coded])
        runs = [(b" ".join(words[k:k + SEED]), i, k) for i, words in enumerate(self.words)
                for k in range(max(1, len(words) - SEED + 1)) if words]
        self.seeds = sorted({run for run, _, _ in runs})
        number = {run: k for k, run in enumerate(self.seeds)}
        places = sorted((number[run], i, k) for run, i, k in runs)
        self.seed_of, self.item_of, self.offset_of = (np.array(x, np.int64) for x in zip(*places)) if places else [np.zeros(0, np.int64)] * 3
        self.first = np.searchsorted(self.seed_of, np.arange(len(self.seeds) + 1))
        # Runs are compared by their words' numbers; a word that no item has gets none.
        keys = [self.key([names[w] for w in run.split(b" ")]) for run in self.seeds]
        order = np.argsort(np.array(keys, np.int64), kind="stable")
        self.keys, self.number = np.array(keys, np.int64)[order], order
        self.short = {len(words) for words in self.words if 0 < len(words) < SEED}

    @staticmethod
    def key(numbers: list) -> int:
        """One number for a run of words; a block has fewer than 2^21 - 1 distinct words."""
        total = 0
        for n in numbers:
            total = total << 21 | n + 1
        return total

    def hits(self, coded: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of seeds in a text, whose words are numbers or -1, and which seeds these are."""
        at, found = [], []
        for n in (SEED, *self.short):
            size = len(coded) - n + 1
            if size <= 0 or not len(self.keys):
                continue
            keys, known = np.zeros(size, np.int64), np.ones(size, bool)
            for k in range(n):
                keys = keys << 21 | coded[k:k + size] + 1
                known &= coded[k:k + size] >= 0
            where = np.flatnonzero(known)
            near = np.minimum(np.searchsorted(self.keys, keys[where]), len(self.keys) - 1)
            same = self.keys[near] == keys[where]
            at.append(where[same])
            found.append(self.number[near[same]])
        return (np.concatenate(at), np.concatenate(found)) if at else (np.zeros(0, np.int64),) * 2


@lru_cache(maxsize=2)
def _items(texts: tuple[str, ...]) -> Items:
    return Items(texts)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """The best local alignment's score by Smith and Waterman, and where in ``text`` it ends."""
    best, end = 0.0, 0
    slope = -GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    for word in item:
        new = np.maximum(row + GAP, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(new + slope) - slope  # gaps in the item
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def spread(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``count`` numbers from each ``begin`` on."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def passages(coded: np.ndarray, items: Items, least: float) -> Iterator[tuple[int, float, int]]:
    """Item, score and end word of the best copy of each item that a text holds."""
    at, seed = items.hits(coded)
    if not len(at):
        return
    order = np.argsort(at, kind="stable")
    at, seed = at[order], seed[order]
    begin = np.cumsum(items.length) - items.length
    slack = (items.length * (1 - least) / -GAP).astype(int)  # a copy with more gaps scores too low
    reach = int((items.length + slack).max())
    near = np.zeros(len(items.names) + 1, bool)  # the last is for words that no item has
    best: dict[int, tuple[float, int]] = {}
    edges = np.searchsorted(at, np.arange(0, len(coded) + STRETCH, STRETCH))
    for x, y in zip(edges[:-1], edges[1:]):
        if x == y:
            continue
        count = items.first[seed[x:y] + 1] - items.first[seed[x:y]]
        place = spread(items.first[seed[x:y]], count)
        item, start = items.item_of[place], np.repeat(at[x:y], count) - items.offset_of[place]
        # A score can't exceed the number of the item's words that stand near.
        words = coded[max(0, at[x] - reach):at[y - 1] + reach]
        near[words] = True
        some = np.unique(item)
        size = items.length[some]
        held = np.add.reduceat(near[items.all_words[spread(begin[some], size)]], np.cumsum(size) - size, dtype=int)
        near[words] = False
        kept = np.isin(item, some[held >= least * size])
        item, start = item[kept], start[kept]
        order = np.lexsort((start, item))
        item, start = item[order], start[order]
        # Seeds of an item are aligned at once if they put its start at places less than half its length apart.
        new = np.ones(len(item), bool)
        new[1:] = (item[1:] != item[:-1]) | (start[1:] - start[:-1] > items.length[item[1:]] // 2 + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(item)) - 1
        for i, a, z in zip(item[first].tolist(), start[first].tolist(), start[last[:len(first)]].tolist()):
            length = len(items.words[i])
            low = max(0, a - int(slack[i]))
            words = coded[low:z + length + int(slack[i])]
            near[words] = True
            held = np.count_nonzero(near[items.coded[i]])
            near[words] = False
            if held < least * length:
                continue
            score, end = align(items.coded[i], words)
            if score >= least * length and score / length > best.get(i, (0, 0))[0]:
                best[i] = score / length, low + end
    for i, (score, end) in sorted(best.items()):
        yield i, score, end


def _coded(text: str | None, items: Items) -> np.ndarray:
    get = items.names.get
    return np.array([get(word, -1) for word in plain_words(text)], np.int64)


def _block_leaks(text: Column, ids: list, texts: tuple[str, ...], id_type: str, least: float) -> Column:
    """An array of item, score and end word for each text, for the items of one block."""
    @F.arrow_udf("array<struct<item:int,score:double,end:int>>")
    def search(values: pa.Array) -> pa.Array:
        items = _items(texts)
        found = [[{"item": i, "score": score, "end": end} for i, score, end in passages(_coded(v.as_py(), items), items, least)]
                 for v in values]
        return pa.array(found, pa.list_(pa.struct([("item", pa.int32()), ("score", pa.float64()), ("end", pa.int32())])))

    names = F.array(*(F.lit(i).cast(id_type) for i in ids))
    return F.transform(search(text), lambda f: F.struct(names[f["item"]].alias("item"), f["score"].alias("score"), f["end"].alias("end")))


def leaked_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", least: float = 0.5) -> Column:
    """For each text, an array of the benchmark items it holds: item, score and end.

    ``score`` is the alignment's score over that of a whole copy, at least ``least``; ``end`` is the
    number of the word after the copy. Items without words are never found, a null text holds none.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text") + 50)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = []
    for block in range(blocks):
        # About BLOCK_BYTES, as the items are dealt by a hash.
        rows = items.where(F.pmod(F.xxhash64("text", "item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        if rows:
            found.append(_block_leaks(F.col(text_col), [r["item"] for r in rows], tuple(r["text"] for r in rows),
                                      items.schema["item"].dataType.simpleString(), least))
    kind = f"array<struct<item:{items.schema['item'].dataType.simpleString()},score:double,end:int>>"
    return F.concat(*found) if found else F.array().cast(kind)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that it holds: item_id, score and end_word."""
    found = docs.select(F.col(id_col), leaked_items(docs, benchmark, text_col, least=least).alias("found"))
    return found.select(id_col, F.explode("found").alias("leak")).select(
        id_col, F.col("leak.item").alias("item_id"), F.col("leak.score").alias("score"), F.col("leak.end").alias("end_word"))
