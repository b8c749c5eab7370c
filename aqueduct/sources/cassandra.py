"""Cassandra tables through the Spark Cassandra connector (its package must be on the classpath)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASSANDRA_FORMAT = "org.apache.spark.sql.cassandra"


def cassandra_options(keyspace: str, table: str, extra: dict | None = None) -> dict:
    return {"keyspace": keyspace, "table": table, **(extra or {})}


def read_cassandra(spark: SparkSession, keyspace: str, table: str,
                   options: dict | None = None) -> DataFrame:
    """A whole table; the connector splits it by token range, one task per split."""
    return (spark.read.format(CASSANDRA_FORMAT)
            .options(**cassandra_options(keyspace, table, options)).load())
