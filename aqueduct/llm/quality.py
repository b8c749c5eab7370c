"""Score documents by rules learned from labels: boosted trees over statistics of the text.

The trees are grown here with numpy on a bounded sample of labelled documents, and flattened into
arrays of nodes, so that a batch of documents walks all of them at once. Features that can only speak
against a text, such as its share of repeated lines, are held monotonic: more of them never raises
the score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
#: Features of the trees, and -1 for those of which more may only lower the score.
FEATURES = {"words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_lines": -1, "repeated_words": -1,
            "capitals": 0, "exclamations_per_word": -1, "digits": 0, "stops_per_word": 0, "distinct_words": 0}
SPACES = b" \t\n\v\f\r"


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The ``COUNTS`` and ``FEATURES`` of a text.

    Words are runs of anything but ASCII white space. n_dup_lines counts lines with a word that equal
    an earlier one; n_repeat_words counts the words in runs of five that the text has twice or more.
    """
    data = (text or "").encode()
    words = data.split()
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    chars = len(text) - sum(map(data.count, (bytes([b]) for b in SPACES)))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip(SPACES)]
    repeated = 0
    named = np.fromiter(map(hash, words), np.int64, n).astype(np.uint64)
    if n > WINDOW:
        runs = np.zeros(n - WINDOW + 1, np.uint64)
        for k in range(WINDOW):
            runs = (runs ^ runs >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + named[k:k + len(runs)]
        order = np.argsort(runs)
        same = runs[order[1:]] == runs[order[:-1]]
        twice = np.zeros(n + 1, np.int64)
        again = np.union1d(order[1:][same], order[:-1][same])
        np.add.at(twice, again, 1)
        np.add.at(twice, again + WINDOW, -1)
        repeated = int((np.cumsum(twice[:n]) > 0).sum())
    capitals = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    digits = len(data) - len(data.translate(None, b"0123456789"))
    counts = [n, chars, symbols, len(lines) - len(set(lines)), repeated]
    return counts, [np.log1p(n), chars / n, symbols / n, counts[3] / len(lines), repeated / n, capitals / chars,
                    data.count(b"!") / n, digits / chars, (data.count(b".") + data.count(b",")) / n, len(set(words)) / n]


class Trees(NamedTuple):
    """Nodes of all trees. A leaf is its own child on both sides, so that every walk takes ``depth`` steps."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of a good label for each row of features."""
        at = np.repeat(self.roots[None, :], len(rows), axis=0)
        for _ in range(self.depth):
            low = np.take_along_axis(rows, self.feature[at], axis=1) <= self.cut[at]
            at = np.where(low, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-self.base - self.value[at].sum(axis=1)))


def grow(rows: np.ndarray, good: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2,
         bins: int = 64, least: int = 5) -> Trees:
    """Trees boosted on the logistic loss; ``signs`` holds 1, -1 or 0 for each feature's direction.

    A split on a signed feature is allowed only if its sides' values are in that order, and everything
    below a side stays on that side of the two values' middle.
    """
    share = float(np.clip(good.mean(), 0.01, 0.99)) if len(good) else 0.5
    base = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []  # feature, cut, left, right, value
    roots = []
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in rows.T] if len(rows) else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)], axis=1) if len(rows) else rows
    guess = np.full(len(rows), base)

    def leaf(value: float) -> int:
        nodes.append([0, 0.0, len(nodes), len(nodes), value])
        return len(nodes) - 1

    def value_of(g, h):
        return -g / (h + 1.0)

    def build(here: np.ndarray, left_depth: int, low: float, high: float) -> int:
        g, h = slope[here], curve[here]
        value = float(np.clip(value_of(g.sum(), h.sum()), low, high))
        best = (1e-6, None)
        if left_depth and len(here) >= 2 * least:
            for f, sign in enumerate(signs):
                size = len(cuts[f]) + 1
                gs, hs, ns = (np.cumsum(np.bincount(binned[here, f], w, size))[:-1] for w in (g, h, np.ones(len(here))))
                gr, hr = g.sum() - gs, h.sum() - hs
                a, b = np.clip(value_of(gs, hs), low, high), np.clip(value_of(gr, hr), low, high)
                gain = -(gs * a + (hs + 1) * a * a / 2 + gr * b + (hr + 1) * b * b / 2) + g.sum() * value + (h.sum() + 1) * value**2 / 2
                gain[(ns < least) | (len(here) - ns < least) | (sign * (b - a) < 0)] = 0
                k = int(np.argmax(gain)) if len(gain) else 0
                if len(gain) and gain[k] > best[0]:
                    best = (float(gain[k]), (f, k, float(a[k]), float(b[k])))
        if best[1] is None:
            guess[here] += rate * value
            return leaf(rate * value)
        f, k, a, b = best[1]
        middle, sign = (a + b) / 2, signs[f]
        me = leaf(0.0)
        goes_left = binned[here, f] <= k
        left = build(here[goes_left], left_depth - 1, middle if sign < 0 else low, middle if sign > 0 else high)
        right = build(here[~goes_left], left_depth - 1, middle if sign > 0 else low, middle if sign < 0 else high)
        nodes[me] = [f, float(cuts[f][k]), left, right, 0.0]
        return me

    for _ in range(trees if len(rows) else 0):
        chance = 1 / (1 + np.exp(-guess))
        slope, curve = chance - good, chance * (1 - chance)
        roots.append(build(np.arange(len(rows)), depth, -np.inf, np.inf))
    table = np.array(nodes).reshape(-1, 5)
    return Trees(table[:, 0].astype(int), table[:, 1], table[:, 2].astype(int), table[:, 3].astype(int), table[:, 4],
                 np.array(roots, int), depth, base)


def measured(text: Column) -> Column:
    """A struct of a text column's ``COUNTS`` and its ``features``, an array."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS) + ", features array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        found = [statistics(text.as_py()) for text in texts]
        columns = [pa.array([counts[k] for counts, _ in found], pa.int64()) for k in range(len(COUNTS))]
        return pa.StructArray.from_arrays([*columns, pa.array([f for _, f in found], pa.list_(pa.float64()))], [*COUNTS, "features"])

    return measure(text)


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", most: int = 20_000) -> Trees:
    """Trees fitted to at most ``most`` labelled documents, those whose ids have the smallest hashes."""
    known = labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("good"))
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(most)
    # Bounded by ``most`` rows of a few numbers each.
    rows = docs.join(F.broadcast(known), id_col).select("good", measured(F.col(text_col))["features"].alias("features"))
    rows = rows.orderBy(F.xxhash64("features"), "good").limit(most).toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(-1, len(FEATURES))
    return grow(features, rows["good"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, trees: Trees, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per document: its id, the ``COUNTS``, base_failed, score and kept.

    base_failed holds with fewer than 10 words, or more than 20 in 100 of them in repeated runs. A
    document is kept if it didn't fail and the trees give it ``least`` or more. A null or blank text
    has counts of 0 and fails. Repeated rows stay.
    """
    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        rows = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
        return pa.array(trees.score(rows))

    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = docs.select(F.col(id_col), measured(F.col(text_col)).alias("found")).select(id_col, "found.*")
    return found.select(id_col, *COUNTS, failed.alias("base_failed"), score("features").alias("score")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= least))
