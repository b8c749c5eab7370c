"""The operators applied to the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.llm import (collocations, language, leaks, licenses, pieces, quality, rule_ensemble, search, secret_scan, shards, similar,
                          substrings, token_counts)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a byte-level BPE vocabulary, and whether they exceed 512."""
    return token_counts.token_counts(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))


def find_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.licence_report(documents(spark, folder))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials that each document holds."""
    return secret_scan.secret_report(documents(spark, folder))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of what they decode to."""
    encoded = pieces.encode_documents(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", *pieces.digests())


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them is, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def tell_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model learned from the documents that aren't held out."""
    docs = documents(spark, folder)
    model = language.learn_languages(docs.where(~held_out()))
    told = docs.select("doc_id", held_out().alias("held_out"), language.language(F.col("text"), model).alias("told"))
    return told.select("doc_id", "held_out", "told.*")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size, by ranges of their ids."""
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    placed = shards.shard_by_size(documents(spark, folder), F.col("doc_id"), size, 16, (F.col("doc_id"), crc))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether it is kept, by rules learned from the labels."""
    docs = documents(spark, folder)
    trees = quality.learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge_quality(docs, trees)


def cut_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the long passages that stand anywhere else too."""
    cut = substrings.cut_repeats(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_similar(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates to which each document belongs."""
    return similar.similar_documents(documents(spark, folder))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, whole or edited."""
    return leaks.find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words attract each other most."""
    return collocations.collocations(documents(spark, folder))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each item of the benchmark by the terms they share."""
    return search.search(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, by rules learned from the labels of those that aren't held out."""
    docs = documents(spark, folder)
    model = rule_ensemble.learn_rules(docs.where(~held_out()), spark.read.parquet(f"{folder}/labels.parquet"))
    return rule_ensemble.score_quality(docs.select("doc_id", held_out().alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")
