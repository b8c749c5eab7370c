"""Tell the language of a text from its words, and of unknown words from their letters.

A known word speaks for each language by the logarithm of its frequency there. An unknown word is
scored by its character n-grams, the longest ones of which the model knows any. Both tables are
learned from texts whose language is given.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqueduct.llm.batches import slices
from aqueduct.llm.stored import stored
from aqueduct.session import job_folder

UNKNOWN = "und"
LONGEST = 5
MIX = np.uint64(0x9E3779B97F4A7C15)
BLANK = np.uint32(32)


class Table(NamedTuple):
    """Sorted hashes of words or n-grams, and for each the log frequency in every language."""

    keys: np.ndarray
    scores: np.ndarray

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


class Model(NamedTuple):
    languages: list[str]
    words: Table
    grams: list[Table]  # of length 1, 2, ...


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(31)) * MIX
    return values ^ values >> np.uint64(29)


def letters_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' characters with a blank for all but letters, and each word's start and end."""
    chars = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le"), np.uint32)
    chars = np.where(_letters()[chars], chars, BLANK)
    edge = np.flatnonzero(np.diff(chars != BLANK)) + 1
    return chars, edge[::2], edge[1::2]


def word_keys(chars: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word."""
    if not len(start):
        return np.zeros(0, np.uint64)
    place = np.arange(len(chars)) - np.repeat(np.concatenate([[0], start]), np.diff(np.concatenate([[0], start, [len(chars)]])))
    each = np.where(chars == BLANK, np.uint64(0), mixed(chars.astype(np.uint64) | place.astype(np.uint64) << np.uint64(21)))
    return np.add.reduceat(each, start)


def gram_keys(chars: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each n-gram of the words given, each with a blank before and after it, and its word."""
    count = np.maximum(end - start + 3 - n, 0) if n > 1 else end - start
    word = np.repeat(np.arange(len(start)), count)
    first = np.arange(len(word)) - np.repeat(np.cumsum(count) - count, count) + (start - (n > 1))[word]
    keys = np.full(len(first), np.uint64(n))
    for k in range(n):
        keys = mixed(keys + chars[first + k])
    return keys, word


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most_texts: int = 20_000,
                    most_words: int = 20_000) -> Model:
    """A model of the languages named in ``lang_col``, from about ``most_texts`` texts of each, drawn by a hash.

    Of each language it keeps about the ``most_words`` commonest words, whatever other languages there are;
    a hash decides between the least common of them.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    known = known.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))
    parts = 1 << 40
    drawn = known.join(F.broadcast(sizes), "lang").where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(parts)) < F.lit(most_texts) / F.col("texts") * parts)
    words = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = stored(words.where(F.col("word") != "").groupBy("lang", "word").count(), f"{job_folder(docs.sparkSession, 'languages')}/words")
    # How many words each count has is known first, so that no more than the words kept reach the driver.
    rows = counts.groupBy("lang", "count").agg(F.count("*").alias("words"))
    left = most_words + F.col("words") - F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("count")))
    share = rows.select("lang", "count", (left / F.col("words") * parts).alias("share")).where("share > 0")
    counts = counts.join(share, ["lang", "count"]).where(F.pmod(F.xxhash64("word"), F.lit(parts)) < F.col("share")).select("lang", "word", "count").toPandas()
    counts = counts.sort_values(["lang", "word"], ignore_index=True)
    languages = sorted(counts["lang"].unique())
    of = counts["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy(int)
    weight = counts["count"].to_numpy(float)
    chars, start, end = letters_of(counts["word"].tolist())
    if len(start) != len(of):  # a word may hold letters that only one of Spark and Python knows
        owner = np.cumsum([1 + len(w) for w in counts["word"]])
        at = np.searchsorted(owner, start)
        of, weight = of[at], weight[at]

    def table(keys: np.ndarray, of: np.ndarray, weight: np.ndarray, least: float) -> Table:
        found, back = np.unique(keys, return_inverse=True)
        held = np.zeros((len(found), len(languages)))
        np.add.at(held, (back, of), weight)
        logs = np.log((held + 0.1) / (held.sum(axis=0) + 0.1 * len(found)))
        kept = held.sum(axis=1) >= least
        return Table(found[kept], logs[kept].astype(np.float32))

    grams = []
    for n in range(1, LONGEST + 1):
        keys, word = gram_keys(chars, start, end, n)
        grams.append(table(keys, of[word], weight[word], 3))
    return Model(languages, table(word_keys(chars, start, end), of, weight, 3), grams)


def score_texts(texts: list[str], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """For each text, the chance of every language, and whether it has a letter."""
    lower = [text.lower() for text in texts]
    chars, start, end = letters_of(lower)
    text_of = np.searchsorted(np.cumsum([1 + len(t) for t in lower]), start)
    scores = np.zeros((len(start), len(model.languages)))
    row = model.words.find(word_keys(chars, start, end))
    scores[row >= 0] = model.words.scores[row[row >= 0]]
    left = np.flatnonzero(row < 0)
    for n in range(LONGEST, 0, -1):
        keys, word = gram_keys(chars, start[left], end[left], n)
        row = model.grams[n - 1].find(keys)
        word, row = word[row >= 0], row[row >= 0]
        known = np.bincount(word, minlength=len(left))
        for k in range(len(model.languages)):
            total = np.bincount(word, model.grams[n - 1].scores[row, k], len(left))
            scores[left, k] = total / np.maximum(known, 1)
        left = left[known == 0]
    total = np.stack([np.bincount(text_of, column, len(texts)) for column in scores.T], axis=1)
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True), np.bincount(text_of, minlength=len(texts)) > 0


def language(text: Column, model: Model) -> Column:
    """lang_pred and score of a text column.

    The language is ``und`` with score 0 if the text is null or has no letter, or if the model knows no
    language. Of equally likely languages the first by name wins.
    """
    @F.arrow_udf("lang_pred string, score double")
    def tell(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(texts, 250_000):
            if model.languages:
                chance, told = score_texts([(t or b"").decode() for t in part], model)
                best = chance.argmax(axis=1)
                names += [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, told)]
                scores += np.where(told, chance.max(axis=1), 0.0).tolist()
            else:
                names += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return tell(text)
