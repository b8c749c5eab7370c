"""Operators on single texts against the tokenizer libraries and plain Python. The texts are made up."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aqueduct.llm import language, licenses, pieces, quality, secret_scan, token_counts

ALPHABET = "aaabcdestvrlm'' '  \n\t\r 0123é ß日本語  !?,.😀\x00\x1c\x85²Ⅷ́▁ａ　\xa0"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    odd = ["".join(draw.choice(ALPHABET) for _ in range(draw.randrange(60))) for _ in range(2000)]
    return [None, "", " ", "  ", "<|endoftext|>", "a <|endoftext|>  b", "<s>", "a" * 5000, " " * 3000, "it's we'll 'S re've", *odd, odd[0]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("n_tokens", F.lit("a column of the input"))


def test_token_counts_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = token_counts.token_counts(docs, path).orderBy("doc_id").collect()
    assert [r["n_tokens"] for r in rows] == want
    assert [r["n_bytes"] for r in rows] == [len((t or "").encode()) for t in texts]


def test_token_counts_hold_when_the_table_of_states_is_full(texts, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    data = [(t or "").encode() for t in texts]
    want = token_counts.TokenCounter(vocabulary).count(data)
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    assert (token_counts.TokenCounter(vocabulary).count(data) == want).all()


def test_pieces_equal_the_library(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        own = pieces.PieceCodec(file.read())
    every = [t or "" for t in texts]
    want = library.encode(every)
    ids, count = own.encode(every)  # without the comparison that corrects a batch
    assert ids.tolist() == [i for x in want for i in x] and count.tolist() == [len(x) for x in want]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    encoded = pieces.encode_documents(docs, path)
    rows = encoded.select("*", *pieces.digests()).orderBy("doc_id").collect()
    assert encoded.columns == ["doc_id", "ids", "decoded"]
    assert [tuple(r)[1:] for r in rows] == [(x, library.decode(x), len(x), digest(",".join(map(str, x))), digest(library.decode(x))) for x in want]


def test_licence_phrases_and_rules():
    found = licenses.scan("Under the MIT license. under the mit license; CC BY-NC")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (11, 3, 0, 8)
    assert found["base_labels"] == "cc-by-nc,mit" and found["score"] == 1.0
    assert licenses.scan("Licensed under the GNU Lesser General Public License")["labels"] == "lgpl"
    assert licenses.scan("SPDX-License-Identifier: Apache-2.0")["labels"] == "apache-2"
    assert licenses.scan("")["labels"] == "" and licenses.scan("to submit a summit")["score"] == 0.0
    assert len(licenses.rules()) > 200


def spellings(pattern):
    """Every text that a pattern of alternatives, optional parts and classes of characters matches."""
    pattern = re.sub(r"\(\?<?!(?:[^()]|\([^()]*\))*\)", "", pattern)  # what may not stand around a name

    def either(at):
        found, done = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, done, at = found + done, [""], at + 1
                continue
            if pattern[at] == "(":
                ways, at = either(at + 3)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                ways, at = [chr(c) for c in range(128) if re.fullmatch(pattern[at:end + 1], chr(c))], end
            else:
                ways = [pattern[at]]
            at += 1
            if pattern[at:at + 1] == "?":
                ways, at = ["", *ways], at + 1
            done = [d + w for d in done for w in ways]
        return found + done, at

    return either(0)[0]


def test_every_spelling_of_a_licence_is_found_alone():
    for label, _, name in licenses.LICENCES:
        for spelling in spellings(name):
            assert licenses.scan(f"licensed under {spelling}")["labels"], spelling
        for _, form in licenses.FORMS if label in licenses.NAMESAKES else [*licenses.FORMS, licenses.SOLE_FORM]:
            for text in spellings(form.replace("{}", "NAME")):
                assert licenses.scan(text.replace("NAME", spellings(name)[-1]))["labels"], text
    for label, _, _, notice in licenses.NOTICES:
        assert all(licenses.scan(text)["labels"] == label for text in spellings(notice))


@pytest.mark.parametrize("text, labels", [
    ("Licensed under GPLv2", "gpl-2"), ("License: GPLv3+", "gpl-3"), ("released under the LGPLv3", "lgpl"), ("under the AGPLv3", "agpl-3"),
    ("under the GPL", "gpl"), ("BSD license", "bsd"), ("BSD 3-Clause License", "bsd-3"), ("the new BSD license", "bsd-3"), ("the Apache license", "apache"),
    ("Apache License, Version 2.0", "apache-2"), ("License: BSL-1.0", "boost"), ("PSF license", "python"), ("FreeBSD license", "bsd-2"), ("It runs under BSD", ""),
])
def test_licences_by_their_common_names(text, labels):
    assert licenses.scan(text)["labels"] == labels


def test_secrets_are_found_once_per_text_and_rule_set(spark, scratch):
    # Made-up credentials.
    rows = [(1, 'password = "abc"'), (2, "é API_KEY: abcdef1234"), (3, "AKIA" + "A1" * 8), (4, "é API_KEY: abcdef1234"), (5, None), (6, "0a" * 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in secret_scan.secret_report(docs, f"{scratch}/ledger").collect()}
    assert found[1]["n_assign"] == 0 and found[3]["n_access"] == 1 and found[6]["n_hex"] == 1
    assert found[2]["spans"] == found[4]["spans"] == "assign:2:21"
    assert found[2]["base_sha256"] == hashlib.sha256(b"assign:2:21").hexdigest()
    assert found[5]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    secret_scan.secret_report(docs.union(spark.createDataFrame([(7, "new")], docs.schema)), f"{scratch}/ledger").collect()
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert ledger.count() == ledger.select("blob").distinct().count() == 6
    clean = secret_scan.scan_secrets(docs).join(docs, "doc_id").select("doc_id", secret_scan.redact(F.col("text"), F.col("spans")).alias("t"))
    assert {r["doc_id"]: r["t"] for r in clean.collect()}[2] == "é [SECRET]"


def test_whole_keys_and_long_logins_are_found():
    # Made-up keys and logins.
    draw = random.Random(6)
    lines = ["".join(draw.choices("ABCDabcdefgh0123+/", k=n)) for n in (64, 64, 64, 9)]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"

    def left(text):
        spans = secret_scan.find_secrets(text)
        return "".join(c for k, c in enumerate(text) if not any(a <= k < z for _, a, z in spans))

    for gap in ("\n", "\r\n", "\\n", "\n  > "):
        body = gap.join(lines)
        assert left(f"see {begin}{gap}{body}{gap}{end} there") == "see  there"
        assert left(f"see {begin}{gap}{body}") == "see "
    assert left(f"see {begin}\n{head}{chr(10).join(lines)}\n{end}\nthere") == "see \nthere"
    assert left(f"see {begin}\n{head}{chr(10).join(lines)}\nmore words follow") == "see \nmore words follow"
    assert left(f"{begin}\n{lines[0]}\n{begin}\n{lines[1]}\n{end} there") == "\n there"
    assert left(f"https://{'u' * 300}:{'Ab-' * 400}@host") == "host"


def test_statistics_equal_a_plain_count():
    draw = random.Random(3)
    for _ in range(300):
        text = "".join(draw.choice(["a", "b", "c#", "é", " ", " ", "\n", "\n", "\t", "\xa0"]) for _ in range(draw.randrange(80)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        again = {k + i for k, run in enumerate(runs) if runs.count(run) > 1 for i in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.statistics(text)[0] == [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)) if words else 0,
                                               len(lines) - len(set(lines)), len(again)]


def test_trees_learn_and_stay_monotonic():
    draw = np.random.default_rng(4)
    rows = draw.random((600, 3))
    good = ((rows[:, 0] < 0.5) & (rows[:, 1] > 0.3)).astype(float)
    trees = quality.grow(rows, good, [-1, 0, -1])
    assert ((trees.score(rows) > 0.5) == good).mean() > 0.97
    for feature in (0, 2):
        low, high = rows.copy(), rows.copy()
        high[:, feature] += draw.random(600)
        assert (trees.score(high) <= trees.score(low) + 1e-12).all()
    assert quality.grow(np.zeros((0, 3)), np.zeros(0), [0, 0, 0]).score(rows).tolist() == [0.5] * 600


def test_languages_are_told_apart(spark):
    words = {"aa": "lorem ipsum dolor amet".split(), "bb": "zwei kraft schnee wald".split()}
    draw = random.Random(5)
    made = [(lang, " ".join(draw.choices(words[lang], k=6))) for lang in words for _ in range(40)]
    model = language.learn_languages(spark.createDataFrame(made, "lang string, text string"))
    asked = spark.createDataFrame([("Lorem dolores",), ("Schneewald!",), ("123",), (None,), ("",)], "text string")
    told = [tuple(r[0]) for r in asked.select(language.language(F.col("text"), model)).collect()]
    assert [name for name, _ in told] == ["aa", "bb", "und", "und", "und"] and told[2][1] == 0.0
    rare = [("cc", "mare vento")] * 3 + [("cc", "vento sole")] * 3
    often = [("aa", f"{' '.join(draw.choices(words['aa'], k=6))} {''.join(draw.choices('xyz', k=9))}") for _ in range(3000)]
    model = language.learn_languages(spark.createDataFrame(often + rare, "lang string, text string"), most_texts=300, most_words=50)
    assert model.languages == ["aa", "cc"]
    assert spark.createDataFrame([("vento",)], "text string").select(language.language(F.col("text"), model)["lang_pred"]).first()[0] == "cc"
    nothing = language.learn_languages(spark.createDataFrame([], "lang string, text string"))
    assert asked.select(language.language(F.col("text"), nothing)["lang_pred"].alias("l")).where("l = 'und'").count() == 5
