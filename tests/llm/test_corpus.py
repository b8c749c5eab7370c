"""Operators over whole corpora against brute force. The texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from aqueduct.llm import leaks, shards, similar, substrings
from aqueduct.operators.components import connected_components

draw = random.Random(7)
WORDS = ["".join(draw.choices("abcdefghij", k=draw.randrange(1, 7))) for _ in range(400)]


def prose(n):
    return " ".join(draw.choices(WORDS, k=n))


def edited(text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    base = prose(200)
    made = [None, "", " \n", "one", "One", "a b c d", "a b c d e", *(prose(60) for _ in range(30)), *(edited(base, draw.randrange(9)) for _ in range(60)),
            base, base, base.upper(), prose(40) + " " + base[:500] + " " + prose(40), "x" * 401, "ab" * 700]
    return [*enumerate(made), (None, base), (3, prose(50)), (3, base)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("size", F.lit("x")).repartition(5)


def test_near_duplicates_equal_all_pairs(docs, rows):
    def runs(text):
        words = (text or "").lower().split()
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets = [runs(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))
    assert Counter(map(tuple, similar.similar_documents(docs).collect())) == want


def test_only_texts_of_candidates_are_shuffled_and_split(spark, docs, monkeypatch, tmp_path):
    plans, write = [], DataFrameWriter.parquet

    def seen(writer, path, **options):
        if path.endswith("/sets"):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, path, **options)

    docs.write.parquet(f"{tmp_path}/docs")
    monkeypatch.setattr(DataFrameWriter, "parquet", seen)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        similar.similar_documents(spark.read.parquet(f"{tmp_path}/docs")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    [plan] = plans
    above, below = plan.split("SortMergeJoin", 1)
    assert "ArrowEvalPython" in above and "ArrowEvalPython" not in below and "might_contain" in below


def test_copies_with_the_same_smallest_run_need_no_graph_search(spark, monkeypatch):
    edges = []
    monkeypatch.setattr(similar, "connected_components", lambda links: edges.append(links.count()) or connected_components(links))
    texts = [" ".join(random.Random(k).choices(WORDS, k=500)) for k in range(5)]
    copies = spark.createDataFrame([(k, f"{text} end{n}") for n in range(3) for k, text in enumerate(texts, 5 * n)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id) for r in similar.similar_documents(copies).collect()} == {(k, k % 5) for k in range(15)}
    assert edges == [0]


@pytest.mark.parametrize("crowded", [4000, 3, 0])
def test_repeated_passages_equal_a_count_of_all_strings(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[p:p + 400] for t in texts for p in range(len(t) - 399))
    want = Counter()
    for (i, _), text in zip(rows, texts):
        covered = {q for p in range(len(text) - 399) if seen[text[p:p + 400]] > 1 for q in range(p, p + 400)}
        want[i, len(text), len(covered), sum(q - 1 not in covered for q in covered), bytes(b for q, b in enumerate(text) if q not in covered)] += 1
    assert Counter((*r[:4], bytes(r[4])) for r in substrings.cut_repeats(docs).collect()) == want


@pytest.mark.parametrize("size,removed", [(399, 0), (400, 400)])
def test_a_repeated_passage_is_cut_by_its_bytes_not_its_words(spark, size, removed):
    passage = " ".join(random.Random(size).choices(WORDS, k=300))[:size]
    assert len(passage.split()) > 50
    texts = spark.createDataFrame([(0, f"A{passage}B"), (1, f"C{passage}D"), (2, passage.upper())], "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_removed) for r in substrings.cut_repeats(texts).collect()}
    assert found == {0: (size + 2, removed), 1: (size + 2, removed), 2: (size, 0)}


def test_shards_are_even_and_gapless(docs, rows):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    for key in (F.col("doc_id"), F.lit(1)):  # the second puts all rows under one key
        placed = shards.shard_by_size(docs, key, size, 4, (F.col("doc_id"),)).collect()
        assert Counter(r["doc_id"] for r in placed) == Counter(i for i, _ in rows)
        by = {}
        for r in placed:
            by.setdefault(r["shard"], []).append(r)
        assert sorted(by) == [0, 1, 2, 3] and all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by.values())
        total = [sum(r["size"] for r in part) for part in by.values()]
        assert max(total) - min(total) <= 2 * max(r["size"] for r in placed)


def test_benchmark_copies_are_found(spark):
    items = [(k, prose(30)) for k in range(20)] + [(98, None), (99, "")]
    texts = [(k, f"{prose(50)} {edited(text, k % 4)} {prose(50)}") for k, text in items[:20]] + [(k, prose(120)) for k in range(100, 200)] + [(200, None), (None, items[3][1])]
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(k, k) for k in range(20)} | {(None, 3)}
    assert all(r["score"] == 1.0 for r in found if r["doc_id"] is not None and r["doc_id"] % 4 == 0)


@pytest.mark.parametrize("copies", [1, 300])
def test_edited_benchmark_copies_are_found_however_many_there_are(spark, copies):
    item = [f"w{k}" for k in range(59)]
    copy = " ".join("changed" if k % 6 == 5 else word for k, word in enumerate(item))
    texts = [(k, f"{prose(20)} {copy} {prose(20)}") for k in range(copies)] + [(k, prose(60)) for k in range(1000, 1000 + copies)]
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(k, 7) for k in range(copies)]


def test_documents_without_a_named_language_are_kept(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "123", None), (3, None, None), (4, "слово", None)], "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 4}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert similar.similar_documents(none).count() == substrings.cut_repeats(none).count() == leaks.find_leaks(none, items).count() == 0
    assert shards.shard_by_size(none, F.col("doc_id"), F.lit(1), 4, (F.col("doc_id"),)).count() == 0
