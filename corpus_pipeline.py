"""Clean a corpus in stages: language, near-duplicates, benchmark leaks, secrets, token ids.

Each stage takes the session, the documents that its predecessor kept, and the folder with the other
tables. Its result is written before the next stage starts, so a lost executor repeats one stage only.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.llm import language, leaks, pieces, secret_scan, similar
from aqueduct.llm.jobs import tokenizer_file
from aqueduct.session import job_folder


def small_batches(spark: SparkSession) -> None:
    """Let Spark hand Python functions 1,000 texts at a time, not 10,000, which bounds the memory of executors.

    Spark reads the setting when a stage's result is written, so it stays for the rest of the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a letter; those that are null or have none go, as no language can be told.

    If no document names its language, there is none to learn, and all documents with a letter stay.
    """
    small_batches(spark)
    model = language.learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language(F.col("text"), model)["lang_pred"] != language.UNKNOWN)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and one row of repeated ones."""
    small_batches(spark)
    key = F.xxhash64("doc_id", "text")  # ids may be null or stand on several texts
    groups = similar.similar_documents(docs.select(key.alias("key"), F.col("text")), "key")
    first = groups.where("key = component_id").select("key").distinct()
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    small_batches(spark)
    return docs.where(F.size(leaks.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with [SECRET] in place of each credential, and n_chars to match."""
    small_batches(spark)
    found = secret_scan.scan_secrets(docs.select("doc_id", "text")).select("blob", "spans").dropDuplicates(["blob"]).where(F.size("spans") > 0)
    rows = docs.select(secret_scan.blob_name(F.col("text")).alias("blob"), F.struct("*").alias("row")).join(found, "blob", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(secret_scan.redact(F.col("row.text"), F.col("spans")))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast(docs.schema["n_chars"].dataType)}
    return rows.select("row", text.alias("clean")).select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and what they decode to, with their number and digests of both."""
    small_batches(spark)
    encoded = pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", *pieces.digests(), "ids", "decoded")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = job_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
