"""Phrases against the reference SQL and a plain count. The texts are made up."""

import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aqueduct.llm import jobs
from aqueduct.llm.collocations import COLLOCATIONS_SQL, collocations, windows
from aqueduct.llm.stored import stored
from tests.conftest import data_path
from tests.oracle import assert_same_rows

SCHEMA = "doc_id long, lang string, text string, n string, phrase string"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_phrases_match_the_reference_sql(spark, folder):
    assert_same_rows(jobs.mine_phrases(spark, data_path(folder)), COLLOCATIONS_SQL, data_path(folder), ["documents"])


def plain(rows, longest, least, inside, top):
    """The phrases by counting each length apart."""
    counts = {}
    for _, lang, text, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        known = [p for p, c in f.items() if len(p) > 1 and c >= least]
        rows = []
        for p in known:
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(b) > len(p) and f" {' '.join(p)} " in f" {' '.join(b)} " and 100 * f[b] >= inside * f[p] for b in known):
                rows.append((-score, -f[p], " ".join(p).encode(), left, right))
        found += [(lang, rank, p.decode(), -a, left, right, n, -s) for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("longest, least, inside, top", [(3, 3, 50, 2000), (2, 2, 50, 5), (4, 2, 70, 40)])
def test_phrases_equal_a_plain_count(spark, longest, least, inside, top):
    draw = random.Random(9)
    words = ["New", "york", "YORK", "city", "é", "É", "\xa0x", "a", "b", "c"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(draw.randrange(30))) for _ in range(120)]
    rows = [(k, draw.choice(["en", "de", None]), text, "other", "column") for k, text in enumerate([None, "", "   ", ",;\n", *texts, *texts[:20], "new york " * 3000])]
    got = collocations(spark.createDataFrame(rows, SCHEMA), longest=longest, least=least, inside_percent=inside, top=top)
    assert sorted(map(tuple, got.collect())) == plain(rows, longest, least, inside, top)


def test_no_words_give_no_phrases(spark):
    for rows in [], [(1, "en", None, "", ""), (None, None, "", "", "")]:
        assert collocations(spark.createDataFrame(rows, SCHEMA)).collect() == []


def test_stored_windows_take_less_room_than_plain_files(spark, scratch):
    draw = random.Random(4)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(2000)]
    docs = spark.createDataFrame([(" ".join(draw.choices(words, k=300)), "en") for _ in range(100)], "text string, lang string")
    counted = windows(docs, F.col("text"), F.col("lang"), 3, 1).coalesce(1)
    stored(counted, f"{scratch}/stored")
    counted.write.parquet(f"{scratch}/plain")
    size = {name: sum(p.stat().st_size for p in Path(scratch, name).glob("*.parquet")) for name in ("stored", "plain")}
    assert size["stored"] < 0.9 * size["plain"]
