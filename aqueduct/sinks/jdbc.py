"""Relational tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "overwrite", batch_size: int = 10_000,
               num_partitions: int | None = None) -> None:
    """Replace (by default) ``table`` with ``df``; each task inserts its partition in batches.
    ``num_partitions`` caps the concurrent connections the database sees."""
    props = {"batchsize": str(batch_size), **(properties or {})}
    if num_partitions:
        df = df.coalesce(num_partitions)
    df.write.jdbc(url, table, mode=mode, properties=props)
