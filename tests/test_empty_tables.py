"""Jobs that write and read back must give an empty result, not an error, when nothing is left to write."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aqueduct.plans import logs, metrics
from aqueduct.streaming import jobs
from tests.conftest import data_path

JOBS = {
    "user_logs": [logs.run_quarantine_bad_rows],
    "metric_records": [metrics.run_encode_protobuf_records, metrics.run_invalid_readings],
    "metric_json_topic": [metrics.run_parse_json_records, jobs.run_json_to_protobuf],
    "metric_proto_topic": [metrics.run_decode_protobuf_records],
}


@pytest.mark.parametrize(("table", "job"), [(t, j) for t, each in JOBS.items() for j in each])
def test_empty_tables_give_empty_results(spark, scratch, table, job):
    schema = pq.read_schema(data_path(f"sf0.001/{table}.parquet"))
    pq.write_table(schema.empty_table(), os.path.join(scratch, f"{table}.parquet"))
    found = job(spark, scratch)
    assert found.columns and found.count() == 0


def test_a_topic_of_rejected_messages_publishes_nothing(spark, scratch):
    """Every message is replaced by text that is no reading, made up for the test."""
    topic = pq.read_table(data_path("sf0.001/metric_json_topic.parquet"))
    place = topic.schema.get_field_index("value")
    kind = topic.schema.field(place)
    text = b"no reading" if "binary" in str(kind.type) else "no reading"
    pq.write_table(topic.set_column(place, kind, pa.array([text] * len(topic), kind.type)), os.path.join(scratch, "metric_json_topic.parquet"))
    assert jobs.run_json_to_protobuf(spark, scratch).count() == 0
    assert metrics.run_parse_json_records(spark, scratch).count() == 0
