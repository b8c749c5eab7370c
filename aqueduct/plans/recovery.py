"""Mend rejected JSON metric messages whose fault is a field name's case or a quoted number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct.functions.json import rows_to_json, with_mended_json
from aqueduct.plans.metrics import Split, load_json_topic, parse_json_messages
from aqueduct.schemas import METRIC_FIELDS
from aqueduct.session import job_folder
from aqueduct.sinks.files import read_split, write_split
from aqueduct.sinks.topics import write_topic_table


def recover_rejected(topic: DataFrame, folder: str, name: str = "metric-records") -> Split:
    """Mend the rejected messages of ``topic`` and publish them again, once each, as a topic under ``folder``/topic.

    Accepted here are the mended readings, with the partition and offset of the message that they come
    from. What can't be mended stays rejected, with partition, offset and payload. Both are held under
    ``folder``/messages. Publishing into a topic folder that exists fails, so a repeated run sends nothing twice.
    """
    rejected = parse_json_messages(topic).where(~F.col("accepted")).select("partition", "offset", "payload")
    rows = with_mended_json(rejected, "payload", ["partition", "offset", "payload"])
    rows = rows.withColumn("status", F.when(F.col("mended"), "recovered").otherwise("rejected")).drop("mended")
    write_split(rows, f"{folder}/messages")
    found = {s: read_split(topic.sparkSession, f"{folder}/messages", s, rows.schema) for s in ("recovered", "rejected")}
    write_topic_table(rows_to_json(found["recovered"].select(*METRIC_FIELDS)), f"{folder}/topic", name, mode="error")
    return Split(accepted=found["recovered"].select("partition", "offset", *METRIC_FIELDS),
                 rejected=found["rejected"].select("partition", "offset", "payload"))


def run_recover_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Mended readings of the JSON metric topic, with the partition and offset of their messages."""
    return recover_rejected(load_json_topic(spark, root), job_folder(spark, "recovered_messages")).accepted
