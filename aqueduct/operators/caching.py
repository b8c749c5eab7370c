"""Tables held while several reports read them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from aqueduct.session import checkpoint_root


def cached_reports(df: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]],
                   level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> dict[str, DataFrame]:
    """Run every report over one cached copy of ``df``, then release the copy.

    The cache is lazy, so each report is materialized (a reliable checkpoint in the shared
    checkpoint folder) while the copy is held; the results stay valid after it is released and
    survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    held = df.persist(level)
    try:
        return {name: _materialize(build(held), level) for name, build in reports.items()}
    finally:
        held.unpersist()


def _materialize(report: DataFrame, level: StorageLevel) -> DataFrame:
    """A reliable checkpoint of ``report``, computed once: the checkpoint write reads the
    report from memory instead of computing it a second time."""
    cached = report.persist(level)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def kept_on_disk(df: DataFrame) -> DataFrame:
    """``df``, kept on disk from its first use until it is unpersisted, in as many partitions as its size needs.

    By default Spark keeps a table in all its shuffle partitions, however small, and writes a file for each.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return df.persist(StorageLevel.DISK_ONLY)
    finally:
        conf.set(setting, before)
