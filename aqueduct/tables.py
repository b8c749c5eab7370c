"""Names of the input tables and how a folder of them is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AIR_READINGS = "air_readings"
AIR_STORE = "air_store"
BOOK_WIDE = "book_wide"
USER_LOGS = "user_logs"
METRIC_JSON_TOPIC = "metric_json_topic"
METRIC_PROTO_TOPIC = "metric_proto_topic"
METRIC_RECORDS = "metric_records"
SHOP_LOGS = "shop_logs"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one Parquet dataset per table."""
    return spark.read.parquet(table_path(root, name))
