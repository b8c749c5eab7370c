"""File writers, and a one-pass writer that keeps classified rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Write options that keep text whole: no trimming of spaces; '' is written quoted, null as an
# empty field, so the readers in aqueduct.sources.files tell them apart again.
_TEXT_WRITE = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8", "emptyValue": '""', "nullValue": ""}


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite",
              partition_by: list[str] | None = None, dynamic: bool = False) -> None:
    """A CSV folder, headerless by default, replacing the folder's earlier content.

    With ``partition_by`` and ``dynamic``, an overwrite replaces only the partition folders
    that ``df`` holds rows for and leaves the others.
    """
    writer = df.write.mode(mode).options(**_TEXT_WRITE).option("header", str(header).lower())
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> None:
    """A Parquet folder, replacing its earlier content by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_split(df: DataFrame, path: str, status: str = "status") -> None:
    """Write every row once, into ``path/<status>=<value>/`` folders, in a single job.

    Keeps rejected rows apart from accepted ones without evaluating the input twice.
    """
    df.write.mode("overwrite").partitionBy(status).parquet(path)


def read_split(spark: SparkSession, path: str, value: str, schema: StructType,
               status: str = "status") -> DataFrame:
    """The rows written by :func:`write_split` with one status; the status column is dropped.

    ``schema`` is that of the rows written: a folder without rows has no file to infer it from.
    """
    return (spark.read.schema(schema).parquet(path).where(f"`{status}` = '{value}'").drop(status))
