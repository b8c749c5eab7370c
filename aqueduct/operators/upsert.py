"""Keyed upsert of a batch of rows into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Keep one whole row per key: the smallest in column order, a fixed tie-break.

    A hash aggregation with map-side combine, so a hot key never gathers in one task.
    """
    others = [c for c in df.columns if c not in key]
    chosen = df.groupBy(*key).agg(F.min(F.struct(*others)).alias("_row"))
    return chosen.select(*key, "_row.*").select(*df.columns)


def split_null_keys(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key column set, rows with a null key column)."""
    complete = F.lit(True)
    for k in key:
        complete = complete & F.col(k).isNotNull()
    return df.where(complete), df.where(~complete)


def keyed_upsert(store: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """The store after an upsert: a key present in ``updates`` takes one update row (whole),
    every other key keeps its stored row. Keys compare exactly; ``updates`` must have no null
    key (see :func:`split_null_keys`).

    The stored rows whose key is updated are removed with an anti join on the key; Spark picks a
    broadcast of the update keys when their measured size allows it, else a shuffle join.
    """
    latest = one_row_per_key(updates.select(*store.columns), key)
    kept = store.join(latest.select(*key), on=key, how="left_anti").select(*store.columns)
    return kept.unionByName(latest)
