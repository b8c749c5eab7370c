"""Declared schemas of the four workloads."""

from __future__ import annotations

from pyspark.sql import types as T

# Store names of the 16 air-quality columns, in file order; "vegitation" keeps the store's spelling.
AIR_STORE_COLUMNS = [
    "date", "no2", "o3", "pm10", "latitude", "longitude", "station_name", "wind_speed_u",
    "wind_speed_v", "dewpoint_temp", "temp", "vegitation_high", "vegitation_low", "soil_temp",
    "total_precipitation", "relative_humidity",
]
AIR_KEY = ["station_name", "date"]
POLLUTANTS = ["no2", "o3", "pm10"]
AIR_MEASURES = [c for c in AIR_STORE_COLUMNS if c not in ("date", "station_name")]

AIR_STORE = T.StructType(
    [T.StructField("date", T.DateType())]
    + [T.StructField(c, T.StringType() if c == "station_name" else T.DoubleType())
       for c in AIR_STORE_COLUMNS[1:]]
)

BOOK_WIDE = T.StructType([
    T.StructField("book_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("publish_date", T.DateType()),
    T.StructField("sale_id", T.StringType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", T.DecimalType(10, 2)),
])
BOOK_COLUMNS = ["book_id", "title", "genre", "publish_date"]
AUTHOR_COLUMNS = ["author_id", "author_name"]
SALE_COLUMNS = ["sale_id", "book_id", "sale_date", "quantity", "price"]

# The activity log: four nullable strings, bound by position.
USER_LOG = T.StructType([T.StructField(c, T.StringType()) for c in
                         ["user_id", "timestamp", "action", "item_id"]])

# One server-metric reading, as carried in JSON, protobuf and the landed CSV files.
METRIC_RECORD = T.StructType([
    T.StructField("metricName", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("region", T.StringType()),
])
METRIC_FIELDS = [f.name for f in METRIC_RECORD.fields]

# The columns a Kafka source yields for each record.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Known metric names with their exclusive upper bounds; every lower bound is 0, inclusive.
METRIC_BOUNDS = {
    "cpu_usage_percentage": 100.0,
    "memory_usage_gb": 64.0,
    "disk_io_rate_mbps": 500.0,
    "network_throughput_mbps": 10000.0,
    "response_time_ms": 20000.0,
    "error_rate_percentage": 100.0,
}

# Canonical action names of the activity log, after trimming and lower-casing.
LOG_ACTIONS = ["view", "click", "search", "add_to_cart", "wishlist", "purchase", "logout"]
