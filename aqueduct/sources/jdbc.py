"""Relational tables over JDBC, read in parallel slices instead of one connection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None, predicates: list[str] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Scan ``table``. With a numeric or date ``partition_column`` and bounds, or with a list of
    disjoint ``predicates``, each slice is read by its own task; without them the whole table
    comes through a single connection."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)
