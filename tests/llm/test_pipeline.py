"""The stages of the corpus pipeline, on documents with further columns whose names a stage might use itself.

Texts, credentials and benchmark items are made up.
"""

import random
import time

import pytest
import sentencepiece

import corpus_pipeline
from aqueduct.llm import secret_scan
from aqueduct.llm.jobs import tokenizer_file

EXTRA = ["blob", "row_key", "spans", "first_key", "key", "row", "held", "id"]
draw = random.Random(11)
WORDS = ["".join(draw.choices("abcdefghij", k=draw.randrange(2, 8))) for _ in range(500)]
ITEM = " ".join(draw.choices(WORDS, k=40))


def prose(n):
    return " ".join(draw.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    copied = prose(120)
    texts = {1: prose(80), 2: copied, 3: copied, 4: copied + " end", 5: f"{prose(30)} {ITEM} {prose(30)}", 6: f"{prose(60)} api_key = abcdef123456 {prose(9)}",
             7: None, 8: "", 9: "12345", 10: prose(3)}
    rows = [(k, text, "en" if k % 2 else None, "web", len(text or ""), *(f"{c}{k}" for c in EXTRA)) for k, text in texts.items()]
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in EXTRA)).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def kept(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    given = {r["doc_id"]: r.asDict() for r in docs.collect()}
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.schema == docs.schema
    rows = {r["doc_id"]: r.asDict() for r in result.collect()}
    for key, row in rows.items():
        assert {c: row[c] for c in EXTRA} == {c: given[key][c] for c in EXTRA}
    return given, rows


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    given, rows = kept(spark, folder, "near_duplicates")
    gone = set(given) - set(rows)  # any one of the three may stay
    assert len(gone) == 2 and gone < {2, 3, 4} and all(rows[k] == given[k] for k in rows)


def test_documents_with_a_benchmark_item_go(spark, folder):
    given, rows = kept(spark, folder, "benchmark_leaks")
    assert set(given) - set(rows) == {5} and all(rows[k] == given[k] for k in rows)


def test_secrets_are_replaced(spark, folder):
    given, rows = kept(spark, folder, "secrets")
    assert set(rows) == set(given) and [k for k in rows if rows[k]["text"] != given[k]["text"]] == [6]
    assert "[SECRET]" in rows[6]["text"] and "abcdef123456" not in rows[6]["text"] and rows[6]["n_chars"] == len(rows[6]["text"])


def test_the_stages_follow_on_each_other(spark, folder):
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert len(rows) == 4 and set(rows) - {2, 3, 4} == {1, 6, 10} and all(r["n_tokens"] > 0 for r in rows.values())


def test_the_result_has_the_token_ids(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    given, _ = kept(spark, folder, "secrets")
    given = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert all(rows[k]["ids"] == library.encode(given[k]) and rows[k]["decoded"] == given[k] for k in (1, 10))


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_runs_that_look_like_tokens_take_no_longer_than_others():
    begin = time.process_time()
    assert secret_scan.find_secrets("eyJ" * 350_000) == []
    assert time.process_time() - begin < 5
    token = "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"
    assert secret_scan.find_secrets(f"see {token} there") == [("web_token", 4, 4 + len(token))]
