"""Cassandra tables through the Spark Cassandra connector."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aqueduct.sources.cassandra import CASSANDRA_FORMAT, cassandra_options


def write_cassandra(df: DataFrame, keyspace: str, table: str, consistency: str = "LOCAL_QUORUM",
                    options: dict | None = None) -> None:
    """Append to an existing table. Cassandra writes are upserts on the primary key, so rows
    whose key is already stored replace the stored row."""
    opts = cassandra_options(keyspace, table,
                             {"spark.cassandra.output.consistency.level": consistency,
                              **(options or {})})
    df.write.format(CASSANDRA_FORMAT).mode("append").options(**opts).save()
