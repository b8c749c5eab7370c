"""File readers. CSV options keep text whole: no trimming, and '' stays distinct from null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Text that marks a null field in CSV files read here. An unquoted empty field is read as this
# marker, so it comes back as null, while a quoted empty field ("") comes back as ''.
NULL_MARKER = "\u0000null\u0000"

_TEXT_READ = {"nullValue": NULL_MARKER, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def _reader(spark: SparkSession, multi_line: bool):
    # multiLine lets quoted fields span lines, at the price of one task per file. Turn it off for large
    # files known to hold no line breaks in fields. The line separator keeps CR and CR LF in fields.
    reader = spark.read.options(**_TEXT_READ).option("multiLine", str(multi_line).lower())
    return reader.option("lineSep", "\n") if multi_line else reader


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A CSV file or folder with a header row; column types are inferred in an extra pass.

    Prefer :func:`read_csv_with_header` when the schema is known: inference reads the data twice.
    """
    return (_reader(spark, multi_line)
            .option("header", "true").option("inferSchema", "true").csv(path))


def read_csv_with_header(spark: SparkSession, path: str, schema: StructType,
                         multi_line: bool = True) -> DataFrame:
    """A CSV with a header row, binding ``schema`` by position and ignoring the header names."""
    return (_reader(spark, multi_line).option("header", "true")
            .option("enforceSchema", "true").schema(schema).csv(path))


def read_csv_headerless(spark: SparkSession, path: str, schema: StructType,
                        multi_line: bool = True) -> DataFrame:
    """A headerless CSV file or folder; a field that does not parse as its type becomes null."""
    return (_reader(spark, multi_line).option("header", "false")
            .option("mode", "PERMISSIVE").schema(schema).csv(path))


def stream_csv_headerless(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headerless CSV files in any folder under ``path``, read as a stream: each new file is new data.

    A file counts as new however old it is, and names of folders add no columns.
    """
    return (spark.readStream.options(**_TEXT_READ).option("multiLine", "true").option("lineSep", "\n")
            .option("recursiveFileLookup", "true").option("maxFileAge", "36500d").schema(schema).csv(path))


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stream_parquet(spark: SparkSession, path: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder, or one Parquet file, read as a stream: each new file is new data."""
    reader = spark.readStream.schema(schema).format("parquet")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        reader = reader.option("pathGlobFilter", target.getName())
        path = target.getParent().toString()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)
