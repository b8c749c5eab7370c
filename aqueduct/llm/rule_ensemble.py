"""Score documents by a few weighted rules over statistics of the text, as plain column expressions.

Shallow trees are grown on labelled documents. Each path from a root down to a node is a rule, such as
"many symbols to a word and few different words". A lasso logistic regression weighs the rules and sets
most weights to zero; what remains is compiled into one expression that Spark runs without Python.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqueduct.llm.stored import stored
from aqueduct.session import job_folder

STATISTICS = ["words", "word_length", "symbols_per_word", "capitals", "marks_per_word", "digits", "stops_per_word", "different_words", "repeated_lines"]


def statistics(docs: DataFrame, text: Column) -> DataFrame:
    """The ``STATISTICS`` of ``text``, all 0 where it has no word, beside ``row``, a struct of the columns of ``docs``.

    Each step is a projection of its own whose columns the next one reads several times, so that Spark
    works each out once.
    """
    text = F.coalesce(text, F.lit(""))
    blank = F.translate(text, "\t\n\v\f\r", " " * 5)
    signs = {"symbols": r"#*$%&|<>@^~=_\\", "capitals": "A-Z", "marks": "!?", "digits": "0-9", "stops": ".,;:"}
    parts = docs.select(F.struct("*").alias("row"), F.array_remove(F.split(blank, " "), "").alias("all"), F.array_remove(F.split(text, "\n"), "").alias("lines"),
                        *[F.length(F.regexp_replace(text, f"[^{kept}]+", "")).alias(name) for name, kept in signs.items()])
    sizes = parts.select("row", *signs, F.size("all").alias("n"), F.size(F.array_distinct("all")).alias("different"), F.length(F.array_join("all", "")).alias("chars"),
                         F.size("lines").alias("lines"), F.size(F.array_distinct("lines")).alias("different_lines"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    values = [F.log1p("n"), share("chars", "n"), share("symbols", "n"), share("capitals", "chars"), share("marks", "n"), share("digits", "chars"),
              share("stops", "n"), share("different", "n"), F.when(F.col("lines") > 0, 1.0 - share("different_lines", "lines")).otherwise(0.0)]
    return sizes.select("row", *[value.alias(name) for name, value in zip(STATISTICS, values)])


class Condition(NamedTuple):
    """Whether a statistic is above a cut, or at most as high."""

    statistic: str
    above: bool
    cut: float

    def holds(self) -> Column:
        value = F.col(self.statistic)
        return value > self.cut if self.above else value <= self.cut


Rule = frozenset[Condition]


def holds(rule: Rule) -> Column:
    """Whether all conditions of a rule hold."""
    met = F.lit(True)
    for condition in sorted(rule):
        met = met & condition.holds()
    return met


def paths(tree: str) -> set[Rule]:
    """The rules of a tree, from its description: one for each way from the root down to a node."""
    found, way = set(), []
    for indent, feature, sign, cut in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", tree, re.MULTILINE):
        way = way[:len(indent) - 2] + [Condition(STATISTICS[int(feature)], sign == ">", float(cut))]
        found.add(frozenset({(c.statistic, c.above): c for c in way}.values()))  # of two cuts on one side, the deeper is tighter
    return found


class RuleModel(NamedTuple):
    """Rules with weights; ``base`` is the score's logit where none holds."""

    weights: dict[Rule, float]
    base: float

    def score(self) -> Column:
        """The chance of a good label, from columns of the ``STATISTICS``."""
        logit = F.lit(self.base)
        for rule, weight in self.weights.items():
            logit = logit + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-logit))


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                most: int = 20_000, trees: int = 10, depth: int = 3, penalty: float = 0.001, seed: int = 7) -> RuleModel:
    """Rules fitted to at most ``most`` labelled documents, those whose ids have the smallest hashes.

    Of a document's labels the largest counts; null ones don't. Without both labels there is no rule,
    and every document scores as the known ones do: 1, 0, or 0.5 if there are none.
    """
    known = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("known_id")).agg((F.max(label_col) > 0).cast("double").alias("label"))
    texts = docs.select(F.col(id_col).alias("text_id"), F.col(text_col).alias("text"))
    known = known.join(texts.select(F.col("text_id").alias("known_id")).distinct(), "known_id", "left_semi").orderBy(F.xxhash64("known_id"), "known_id").limit(most)
    # Bounded by ``most`` rows of an id and a label.
    sample = statistics(texts.join(F.broadcast(known), F.col("text_id") == F.col("known_id")), F.col("text")).select("row.label", *STATISTICS)
    sample = stored(sample, f"{job_folder(docs.sparkSession, 'rule_ensemble')}/sample")
    seen = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(seen) < 2:
        return RuleModel({}, {0.0: -20.0, 1.0: 20.0}[seen[0]] if seen else 0.0)
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(vectors)
    rules = sorted(set().union(*(paths(tree.toDebugString) for tree in forest.trees)), key=sorted)
    met = sample.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    fitted = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=50).fit(met)
    return RuleModel({r: float(w) for r, w in zip(rules, fitted.coefficients.toArray()) if w}, float(fitted.intercept))


def score_quality(docs: DataFrame, model: RuleModel, text_col: str = "text") -> DataFrame:
    """``docs`` with score, from 0 to 1 and higher for a good text, and predicted, 1 from a score of 0.5.

    A null or empty text has statistics of 0 and is scored by them. Repeated rows stay; a column of the
    input named score or predicted is replaced.
    """
    scored = statistics(docs, F.col(text_col)).select("row", model.score().alias("score"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("score", "predicted")]
    return scored.select(*kept, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
