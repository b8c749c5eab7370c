"""Folder layouts keyed by a column: one folder per key value under one root.

Spark escapes the key value in the folder name (``<folder>=<escaped value>``), so a value such
as '../x' cannot leave the root. Partitioning removes the partition column from the files, so
the folder is keyed on a copy and the files keep the key column itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.sinks.files import write_csv

BATCH_FOLDER = "batch_id"


def _keyed(df: DataFrame, key: str, folder: str) -> DataFrame:
    return df.withColumn(folder, F.col(key))


def write_latest_by_key(batch: DataFrame, key: str, root: str, folder: str = "metric",
                        one_file_per_key: bool = True) -> None:
    """Replace, for each key value present in ``batch``, that key's folder with the batch's rows,
    as headerless CSV; folders of keys absent from the batch keep their content.

    With ``one_file_per_key`` the batch is hash-partitioned by key first, so each folder gets a
    single file, written by a single task.
    """
    keyed = _keyed(batch, key, folder)
    if one_file_per_key:
        keyed = keyed.repartition(folder)
    write_csv(keyed, root, header=False, mode="overwrite", partition_by=[folder], dynamic=True)


def write_history_by_key(batch: DataFrame, batch_id: int, key: str, root: str,
                         folder: str = "metric") -> None:
    """Append ``batch`` to one headerless CSV folder per key value, in a ``batch_id=<n>``
    subfolder that a replay of the same batch replaces instead of duplicating."""
    keyed = _keyed(batch, key, folder).withColumn(BATCH_FOLDER, F.lit(batch_id))
    write_csv(keyed, root, header=False, mode="overwrite", partition_by=[folder, BATCH_FOLDER],
              dynamic=True)
