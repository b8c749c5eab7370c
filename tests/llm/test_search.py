"""Ranked search against the reference SQL and against scoring every document. The texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from aqueduct.llm import jobs, search
from tests.conftest import data_path
from tests.oracle import assert_same_rows

DOCS, ITEMS = "doc_id long, text string, score string, item_id string", "item_id string, text string, rank string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_the_reference_sql(spark, folder):
    assert_same_rows(jobs.search_benchmark(spark, data_path(folder)), search.SEARCH_SQL, data_path(folder), ["documents", "benchmark"])


def plain(docs, items, top):
    """Every document's score for every item."""
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(d[0], Counter(terms(d[1]))) for d in docs]
    documents, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    found = []
    for item in items:
        scores = []
        for doc, c in held:
            m = 25 + 75 * c.total() * documents // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(item[1]) if t in c)
            scores += [(-score, doc)] if score else []
        found += [(item[0], rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("cells, block_terms, top", [(8_000_000, 16_384, 10), (200, 5, 3), (5000, 16_384, 1)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells, block_terms, top):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    draw = random.Random(8)
    words = [f"w{k}" for k in range(40)] + ["The", "the", "É", "é"]
    text = lambda most: " ".join(draw.choices(words, [1 / (k + 1) for k in range(len(words))], k=draw.randrange(most)))
    texts = [text(50) for _ in range(300)]
    docs = [(k, t, "other", "column") for k, t in enumerate([None, "", "!", "w0 " * 20_000, *texts, *texts[:40], *["w7 w8"] * 30])]
    items = [(f"i{k}", t, "other") for k, t in enumerate([None, "", "unknown", "w7", "w8 w8 w7", *[text(12) for _ in range(25)]])]
    got = search.search(spark.createDataFrame(docs, DOCS).repartition(5), spark.createDataFrame(items + items[:4], ITEMS), top=top)
    assert sorted(map(tuple, got.collect())) == plain(docs, items, top)


def test_search_stops_before_it_has_met_every_document():
    import numpy as np
    n = 4000
    doc, impact = np.tile(np.arange(n), 2), np.concatenate([np.arange(n, 0, -1), np.arange(n, 0, -1)])
    lists = search.ImpactLists(doc, np.repeat([0, 1], n), impact, n, 2)
    looked = []
    lists.table = type("Table", (), {"__len__": lambda _: n, "__getitem__": lambda _, at, table=lists.table: (looked.append(at[0].size), table[at])[1]})()
    found, scores = lists.search(np.array([0, 1]), np.array([1, 1]), 10, 1)
    assert sorted(scores)[-10:] == [2 * (n - k) for k in range(9, -1, -1)] and sum(looked) < 50


def test_empty_tables_give_no_ranks(spark):
    some = [(1, "a b", "", "")], [("i", "a", "")]
    for docs, items in ([], some[1]), (some[0], []), ([], []), ([(1, None, "", ""), (None, "", "", "")], some[1]):
        assert search.search(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect() == []
