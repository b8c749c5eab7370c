"""Starting, bounding and resuming streaming queries, and idempotent micro-batch writes.

Every query has a checkpoint folder of its own. A micro-batch sink writes its output under a
``batch_id=<n>`` partition in dynamic overwrite mode, so a batch replayed after a failure
replaces what its first attempt wrote instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COLUMN = "batch_id"


def run_stream(writer: DataStreamWriter, checkpoint: str, processing_time: str | None = "5 seconds",
               available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
    """Start ``writer`` with its own checkpoint, either every ``processing_time`` or, with
    ``available_now``, over the data present at start and then stop."""
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time))
    return writer.start()


def run_to_completion(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in one or more micro-batches, and wait for the end."""
    query = run_stream(writer, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def route_batches(stream: DataFrame, sink: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """Hand each micro-batch and its id to a batch sink."""
    return stream.writeStream.foreachBatch(sink)


def write_batch(df: DataFrame, batch_id: int, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> None:
    """Write one micro-batch under ``batch_id=<n>``, replacing an earlier attempt of it."""
    writer = (df.withColumn(BATCH_COLUMN, F.lit(batch_id)).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(*(partition_by or []), BATCH_COLUMN))
    writer.options(**(options or {})).format(fmt).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def read_batches(spark: SparkSession, path: str, schema: StructType,
                 after: int | None = None, through: int | None = None) -> DataFrame:
    """Micro-batch outputs under ``path`` (without the batch column), optionally only batches
    with ``after < batch_id <= through``; empty if none yet. The batch bounds prune folders."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    with_batch = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType())])
    df = spark.read.schema(with_batch).parquet(path)
    if after is not None:
        df = df.where(F.col(BATCH_COLUMN) > after)
    if through is not None:
        df = df.where(F.col(BATCH_COLUMN) <= through)
    return df.select(*schema.fieldNames())
