import os

import pytest

from aqueduct.streaming import jobs
from tests.conftest import data_path
from tests.oracle import normalized
from tests.test_streaming import _split_topic

CASES = [
    (jobs.run_json_to_protobuf, "metric_json_topic"),
    (jobs.run_protobuf_to_history, "metric_proto_topic"),
    (jobs.run_minute_avg_stream, "metric_json_topic"),
    (jobs.run_abandoned_carts_stream, "shop_logs"),
    (jobs.run_hourly_action_counts_stream, "user_logs"),
]


@pytest.mark.parametrize("job,table", CASES, ids=[c[0].__name__ for c in CASES])
def test_a_later_run_on_the_same_folder_takes_up_new_input_only(spark, scratch, job, table):
    root = data_path("sf0.001")
    source = os.path.join(scratch, f"{table}.parquet")
    last = _split_topic(os.path.join(root, f"{table}.parquet"), source, 2)[-1]
    held = os.path.join(scratch, "held.parquet")
    os.rename(last, held)
    folder = os.path.join(scratch, "job")
    want = normalized(job(spark, root).collect())
    assert normalized(job(spark, scratch, folder).collect()) != want
    os.rename(held, last)
    assert normalized(job(spark, scratch, folder).collect()) == want
    assert normalized(job(spark, scratch, folder).collect()) == want
