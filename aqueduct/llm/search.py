"""Rank documents for search items by the terms they share, without scoring every document.

Each term has an impact list: the documents that hold it, those that it speaks for most first. A search
reads its terms' lists from the top, and looks up every document it meets in all of them. A list's best
position is the end of the documents there that were met without a gap, in whichever list. No document
that wasn't met can score more than the impacts at the best positions add up to, so the search ends when
that sum is below the score that the last place asks for. Documents are searched in blocks; what a block
finds raises the bar for the blocks after it, and Spark ranks the winners of all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from aqueduct.llm.batches import LOWER
from aqueduct.llm.stored import discard, stored
from aqueduct.session import job_folder

#: Items are searched in blocks of about so many different terms, each with a pass over the documents.
BLOCK_TERMS = 16_384
#: Cells of the table of a block's documents and terms, which bounds a task's memory.
CELLS = 8_000_000
#: Places that a search first reads of each list; it doubles them as it goes on.
FIRST_READ = 8


def terms_of(text: bytes | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return (text or b"").translate(LOWER).split()


class Items(NamedTuple):
    """A block of search items; each has the places of its terms in ``terms``, and how often it holds them."""

    ids: list
    terms: dict[bytes, int]
    queries: list[tuple[np.ndarray, np.ndarray]]


def blocks(rows: Iterator[Row]) -> Iterator[Items]:
    """Rows (id, text) in blocks of about ``BLOCK_TERMS`` terms; items without a term are left out."""
    block = Items([], {}, [])
    for item, text in rows:
        held = Counter(terms_of((text or "").encode()))
        if not held:
            continue
        if block.ids and len(block.terms) + len(held) > BLOCK_TERMS:
            yield block
            block = Items([], {}, [])
        places = [block.terms.setdefault(t, len(block.terms)) for t in held]
        block.ids.append(item)
        block.queries.append((np.array(places), np.array(list(held.values()), np.int64)))
    if block.ids:
        yield block


def held_terms(terms: dict[bytes, int]):
    """A function of a text column: n, its number of terms, and which of ``terms`` it holds how many times."""
    @F.arrow_udf("n long, places array<int>, times array<int>")
    def look(texts: pa.Array) -> pa.Array:
        sizes, ends, places, times = [], [0], [], []
        for text in texts.cast(pa.large_binary()):
            words = terms_of(text.as_py())
            found = Counter(map(terms.get, words))
            found.pop(None, None)
            sizes.append(len(words))
            places.extend(found)
            times.extend(found.values())
            ends.append(len(places))
        offsets = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(places, pa.int32())),
                                           pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["n", "places", "times"])

    return look


class Corpus(NamedTuple):
    """Documents with a term, the number of all their terms, and the weight of each term of a block."""

    documents: int
    length: int
    weight: np.ndarray

    def impacts(self, n: np.ndarray, place: np.ndarray, times: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents of ``n`` terms that hold them so many times."""
        size = 100 - 75 + 75 * n * self.documents // self.length
        return self.weight[place] * (1_000_000_000 * times // (1000 * times + 8 * size))


class ImpactLists:
    """The impact lists of some documents: by term from the top, and as a table for looking documents up."""

    def __init__(self, doc: np.ndarray, place: np.ndarray, impact: np.ndarray, documents: int, terms: int):
        order = np.lexsort((doc, -impact, place))
        self.doc, self.impact = doc[order], impact[order]
        self.start = np.searchsorted(place[order], np.arange(terms + 1))
        self.table = np.zeros((documents, terms), np.int64)
        self.table[doc, place] = impact

    def search(self, places: np.ndarray, times: np.ndarray, top: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``top``, none of them scoring less than ``bar``, which is 1 or more."""
        met = np.zeros(len(self.table), bool)
        start, end = self.start[places], self.start[places + 1]
        ahead = start.copy()  # each list's first document that wasn't met; its best position is the place before
        found, scores, read = np.zeros(0, int), np.zeros(0, np.int64), FIRST_READ
        while True:
            left = ahead < end  # a list met to its end has nothing to add
            if int(self.impact[np.maximum(ahead - 1, start)[left]] @ times[left]) < bar:
                return found, scores
            near = np.concatenate([self.doc[a:min(a + read, z)] for a, z in zip(ahead, end)])
            new = np.unique(near[~met[near]])
            met[new] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.table[np.ix_(new, places)] @ times])
            if len(scores) >= top:
                bar = max(bar, int(np.partition(scores, -top)[-top]))
            good = scores >= bar
            found, scores = found[good], scores[good]
            ahead = np.array([self._first_not_met(met, a, z, read) for a, z in zip(ahead, end)])
            read *= 2

    def _first_not_met(self, met: np.ndarray, at: int, end: int, step: int) -> int:
        while at < end:
            known = met[self.doc[at:min(at + step, end)]]
            gap = int(known.argmin())
            if not known[gap]:
                return at + gap
            at += len(known)
        return end


def search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
           item_text_col: str = "text", top: int = 10) -> DataFrame:
    """Each item's ``top`` documents by score: item_col, rank from 1, id_col and score, which is above 0.

    A term weighs more the fewer documents hold it, and counts less in a long document; equal scores go
    by ascending id. Null and empty texts hold no terms and aren't found. Every row of the documents
    competes, also repeated ones. Repeated items are ranked once; several texts of one item id are each
    ranked from 1. Other columns aren't read. The items are the query set: they pass through the driver
    in blocks of bounded size, while the documents never do.
    """
    spark, folder = docs.sparkSession, job_folder(docs.sparkSession, "search")
    asked = items.select(item_col, item_text_col).distinct()
    id_type, item_type = docs.schema[id_col].dataType.simpleString(), asked.schema[item_col].dataType.simpleString()
    result = spark.createDataFrame([], f"{item_col} {item_type}, rank int, {id_col} {id_type}, score long")
    by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("id"))
    for number, block in enumerate(blocks(asked.toLocalIterator())):
        held = stored(docs.select(F.col(id_col).alias("id"), held_terms(block.terms)(F.col(text_col)).alias("held")).select("id", "held.*"),
                      f"{folder}/terms{number}")
        found = held.mapInArrow(searching(block, term_weights(held, len(block.terms)), top), f"item long, id {id_type}, score long")
        found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
        names = spark.createDataFrame(list(enumerate(block.ids)), f"item long, {item_col} {item_type}")
        result = result.union(stored(found.join(names, "item").select(item_col, "rank", F.col("id").alias(id_col), "score"), f"{folder}/found{number}"))
        discard(spark, f"{folder}/terms{number}")
    return result


def term_weights(held: DataFrame, terms: int) -> Corpus:
    """Counts over all documents, as ``held_terms`` gives them; ``terms`` bounds what reaches the driver."""
    documents, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(terms, np.int64)
    for place, count in held.select(F.explode("places").alias("place")).groupBy("place").count().toLocalIterator():
        holding[place] = count
    return Corpus(documents, length, np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(d) + 1))) for d in holding], np.int64))


def searching(block: Items, corpus: Corpus, top: int):
    """A function that searches batches of documents for all items of the block: item, id and score of what it finds."""
    size = max(1, CELLS // len(block.terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [np.zeros(0, np.int64)] * len(block.ids)  # each item's best scores in this task so far
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch["id"], null_placement="at_start"))  # equal scores go by id
            for low in range(0, len(batch), size):
                part = batch.slice(low, size)
                doc = np.repeat(np.arange(len(part)), pc.list_value_length(part["places"]).to_numpy())
                place, times = (part[c].flatten().to_numpy().astype(np.int64) for c in ("places", "times"))
                lists = ImpactLists(doc, place, corpus.impacts(part["n"].to_numpy()[doc], place, times), len(part), len(block.terms))
                found = []
                for item, query in enumerate(block.queries):
                    docs, scores = lists.search(*query, top, int(tops[item][0]) if len(tops[item]) == top else 1)
                    best = np.lexsort((docs, -scores))[:top]
                    tops[item] = np.sort(np.concatenate([tops[item], scores[best]]))[-top:]
                    found.append((np.full(len(best), item), docs[best], scores[best]))
                items, docs, scores = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(items), part["id"].take(pa.array(docs)), pa.array(scores)], ["item", "id", "score"])

    return run


# Reference SQL (DuckDB) over views named documents and benchmark.
SEARCH_SQL = r"""
with d as (select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from documents),
q as (select item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term from benchmark),
c as (select count(distinct doc_id) as nn, count(*) as ll from d),
len as (select doc_id, 100 - 75 + (75 * count(*) * any_value(nn)) // any_value(ll) as m from d, c group by 1),
tf as (select doc_id, term, count(*) as tf from d group by all),
w as (select term, floor(1000 * ln((2 * any_value(nn) + 2) / (2 * count(*) + 1)))::bigint as w from tf, c group by 1),
s as (select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 8 * m)))::bigint as score
      from q join tf using (term) join w using (term) join len using (doc_id) group by all having score > 0)
select item_id, cast(row_number() over (partition by item_id order by score desc, doc_id) as int) as rank, doc_id, score from s qualify rank <= 10"""
