"""A copy of the activity log that outside analysts may have."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.functions.codes import keyed_code
from aqueduct.plans.logs import load_logs
from aqueduct.session import job_folder
from aqueduct.sinks.files import write_parquet


def export_without_user_ids(logs: DataFrame, folder: str, secret: str | None = None) -> DataFrame:
    """Write every row of ``logs`` into the new folder ``folder``, with user_code in place of user_id, and return the copy.

    An id's code depends on it and ``secret`` alone, so exports with the same secret fit together, and
    nobody without it can find an id by trying. It should therefore be long and random. Without one, or with
    an empty one, a random secret is made up and forgotten. What follows the first '?' of an item goes, as it
    names the visitor's session. Times and actions stay as they are.
    """
    key = secret.encode() if secret else secrets.token_bytes(32)
    copy = logs.select(keyed_code(F.col("user_id"), key).alias("user_code"), "timestamp", "action", F.substring_index("item_id", "?", 1).alias("item_id"))
    write_parquet(copy, folder, mode="error")
    return logs.sparkSession.read.schema(copy.schema).parquet(folder)


def run_export_without_user_ids(spark: SparkSession, root: str) -> DataFrame:
    return export_without_user_ids(load_logs(spark, root), f"{job_folder(spark, 'shared_logs')}/user_logs")
