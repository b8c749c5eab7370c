"""Intermediate tables of a job, written where every executor can read them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Lets a query's shuffle files go when it ends, not when the driver happens to collect garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(rows: DataFrame, path: str, batch: int | None = None, settings: dict[str, str] | None = None) -> DataFrame:
    """``rows`` written to a new folder, tightly packed, and read back; their shuffle files are freed at once.

    Python functions get at most ``batch`` rows at a time, if it is given, which bounds their memory.
    Other ``settings`` of the session hold while the rows are written.
    """
    conf = rows.sparkSession.conf
    wanted = {FREE_SHUFFLES: "true"} | ({BATCH_ROWS: str(batch)} if batch else {}) | (settings or {})
    before = {name: conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        conf.set(name, value)
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        for name, value in before.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote with ``stored`` and has no more use for."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
