"""Rules over statistics of texts: what they learn, and that labels held out are told right. The texts are made up."""

import random

from pyspark.sql import functions as F

from aqueduct.llm import jobs, rule_ensemble
from tests.conftest import data_path

LABELS = "doc_id long, quality int, score string"
DOCS = "doc_id long, text string, score string, row string, words string"


def test_held_out_documents_are_told_right(spark):
    root = data_path("sf0.1")
    told = jobs.score_documents(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out and quality is not null")
    shares = dict(told.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).collect())
    assert shares[0] > 0.95 and shares[1] > 0.99


def test_rules_follow_a_planted_pattern_and_are_few(spark):
    draw = random.Random(2)
    good = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30)) for _ in range(300)]
    bad = [t.replace(" ", " ## ") for t in good[:150]]
    docs = spark.createDataFrame([(k, t, "a", "b", "c") for k, t in enumerate(good + bad)], DOCS)
    labels = spark.createDataFrame([(k, int(k < 300), "") for k in range(450)] + [(1, None, ""), (2, 0, ""), (9999, 1, "")], LABELS)
    model = rule_ensemble.learn_rules(docs, labels)
    assert 0 < len(model.weights) < 40
    odd = spark.createDataFrame([(None, None, "a", "b", "c"), (7, "", "a", "b", "c"), (7, "# " * 100_000, "a", "b", "c")], DOCS)
    scored = rule_ensemble.score_quality(docs.union(odd), model)
    assert scored.columns == ["doc_id", "text", "row", "words", "score", "predicted"]
    rows = scored.collect()
    assert all(r["predicted"] == (r["doc_id"] < 300) for r in rows[:450])
    assert len(rows) == 453 and all(0 <= r["score"] <= 1 for r in rows) and rows[450]["score"] == rows[451]["score"]


def test_labels_of_one_kind_give_no_rule(spark):
    docs = spark.createDataFrame([(1, "a b", "", "", ""), (2, "c", "", "", "")], DOCS)
    for quality, want in (1, 1), (0, 0), (None, 1):
        model = rule_ensemble.learn_rules(docs, spark.createDataFrame([(1, quality, "")], LABELS))
        assert not model.weights and [r["predicted"] for r in rule_ensemble.score_quality(docs, model).collect()] == [want, want]
    assert rule_ensemble.score_quality(docs.limit(0), rule_ensemble.learn_rules(docs.limit(0), spark.createDataFrame([], LABELS))).count() == 0


def test_paths_of_a_tree():
    tree = """DecisionTreeClassificationModel: uid=x, depth=2, numNodes=5, numClasses=2, numFeatures=9
  If (feature 0 <= 1.5)
   If (feature 0 <= 0.5)
    Predict: 0.0
   Else (feature 0 > 0.5)
    Predict: 1.0
  Else (feature 0 > 1.5)
   Predict: 0.0
"""
    low, lower, between, high = ("words", False, 1.5), ("words", False, 0.5), ("words", True, 0.5), ("words", True, 1.5)
    assert rule_ensemble.paths(tree) == {frozenset(r) for r in ([low], [lower], [low, between], [high])}
