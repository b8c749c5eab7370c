"""Whether the readings of the JSON topic arrived in the protobuf topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqueduct.plans.metrics import accepted_json_readings, decode_proto_messages
from aqueduct.schemas import METRIC_FIELDS


def audit_delivery(json_topic: DataFrame, proto_topic: DataFrame) -> DataFrame:
    """Readings that the topics hold a different number of times: the five fields, published and delivered.

    ``published`` counts accepted JSON messages and ``delivered`` decodable protobuf messages; neither the
    order of messages nor their partitions matter. Both are counted in one aggregation, without a join.
    """
    published = accepted_json_readings(json_topic).select(*METRIC_FIELDS, F.lit(1).alias("published"), F.lit(0).alias("delivered"))
    delivered = decode_proto_messages(proto_topic).where("accepted").select(*METRIC_FIELDS, F.lit(0).alias("published"), F.lit(1).alias("delivered"))
    counts = published.union(delivered).groupBy(*METRIC_FIELDS).agg(F.sum("published").alias("published"), F.sum("delivered").alias("delivered"))
    return counts.where("published != delivered")
