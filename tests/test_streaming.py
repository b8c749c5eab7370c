import base64
import os

import pyarrow.parquet as pq
import pytest

from aqueduct.functions.protobuf import decode_reading
from aqueduct.plans import metrics
from aqueduct.streaming import jobs
from aqueduct.streaming.transcode import (json_to_protobuf_sink, protobuf_history_sink,
                                          protobuf_latest_sink, topic_folder_writer)
from tests.conftest import data_path
from tests.oracle import assert_same_rows, duckdb_rows, normalized

TABLES = ["metric_json_topic", "metric_proto_topic", "metric_records", "user_logs"]
CASES = [
    (jobs.run_minute_avg_stream, jobs.MINUTE_AVG_STREAM_SQL),
    (jobs.run_sliding_host_avg_stream, jobs.SLIDING_HOST_AVG_STREAM_SQL),
    (jobs.run_end_to_end_average, jobs.END_TO_END_AVERAGE_SQL),
    (jobs.run_hourly_action_counts_stream, jobs.HOURLY_ACTION_COUNTS_STREAM_SQL),
    (jobs.run_sessions_stream, jobs.SESSIONS_STREAM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_results_match_reference_sql(spark, folder, job, sql):
    root = data_path(folder)
    assert_same_rows(job(spark, root), sql, root, TABLES)


def _accepted_json(root):
    return normalized(duckdb_rows(
        f"select {metrics.JSON_FIELDS_SQL} from {metrics.ACCEPTED_JSON_SQL}", root, TABLES))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_json_to_protobuf_decodes_back_to_accepted_readings(spark, folder):
    root = data_path(folder)
    out = jobs.run_json_to_protobuf(spark, root).collect()
    assert all("\n" not in r.value and "\r" not in r.value for r in out)
    decoded = normalized([decode_reading(base64.b64decode(r.value, validate=True)) for r in out])
    assert decoded == _accepted_json(root)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_files_hold_every_decoded_reading(spark, folder):
    root = data_path(folder)
    want = normalized([tuple(r)[2:] for r in metrics.run_decode_protobuf_records(spark, root)
                       .collect()])
    got = normalized([tuple(r) for r in jobs.run_protobuf_to_history(spark, root).collect()])
    assert got == want


def test_distinct_hosts_estimate_is_close(spark):
    root = data_path("odd")
    got = {(r.window_start, r.region): r.approx_hosts
           for r in jobs.run_distinct_hosts_approx_stream(spark, root).collect()}
    exact = {(w, r): n for w, r, n in duckdb_rows(
        f"""{jobs._TIMED_JSON} select date_trunc('hour', et), region, count(distinct host)
            from t where et is not null group by 1, 2""", root, TABLES)}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _split_topic(source, folder, parts):
    """Write a topic table as ``parts`` files, to be read as successive micro-batches."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_transcoding_resumes_after_a_stop(spark, scratch):
    source = os.path.join(data_path("odd"), "metric_json_topic.parquet")
    topic = os.path.join(scratch, "topic")
    paths = _split_topic(source, topic, 3)
    last = paths[-1]
    held = os.path.join(scratch, "held.parquet")
    os.rename(last, held)
    folders = jobs.Folders(os.path.join(scratch, "job"))
    jobs.transcode_json_topic(spark, topic, folders, max_files_per_trigger=1)
    os.rename(held, last)
    jobs.transcode_json_topic(spark, topic, folders, max_files_per_trigger=1)
    out = jobs.read_topic_text(spark, folders.output).collect()
    decoded = normalized([decode_reading(base64.b64decode(r.value)) for r in out])
    assert decoded == _accepted_json(data_path("odd"))


def test_replayed_batches_add_no_rows(spark, scratch):
    root = data_path("odd")
    proto = spark.read.parquet(os.path.join(root, "metric_proto_topic.parquet"))
    history = protobuf_history_sink(os.path.join(scratch, "h"), os.path.join(scratch, "hr"))
    history(proto, 0)
    history(proto, 0)
    landed = jobs.read_metric_folders(spark, os.path.join(scratch, "h"))
    assert landed.count() == metrics.run_decode_protobuf_records(spark, root).count()
    publish = json_to_protobuf_sink(topic_folder_writer(os.path.join(scratch, "t"), "t"),
                                    os.path.join(scratch, "tr"))
    js = spark.read.parquet(os.path.join(root, "metric_json_topic.parquet"))
    publish(js, 7)
    publish(js, 7)
    assert jobs.read_topic_text(spark, os.path.join(scratch, "t")).count() == \
        len(_accepted_json(root))


def test_latest_files_keep_each_names_last_batch(spark, scratch):
    # Made-up readings: batch 0 holds names a and b, batch 1 only a.
    rows0 = [("a", 1.0, "t0", "h", "r"), ("b", 2.0, "t0", "h", "r"), ("../b", 3.0, "t0", "h", "r")]
    rows1 = [("a", 5.0, "t1", "h", "r")]
    from aqueduct.functions.protobuf import encode_reading
    from pyspark.sql import functions as F

    def topic(rows):
        values = [(base64.b64encode(encode_reading(*r)).decode(),) for r in rows]
        return (spark.createDataFrame(values, "value string")
                .select(F.col("value").cast("binary").alias("value"),
                        F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp")))
    root = os.path.join(scratch, "latest")
    sink = protobuf_latest_sink(root, os.path.join(scratch, "rej"))
    sink(topic(rows0), 0)
    sink(topic(rows1), 1)
    got = sorted(tuple(r) for r in jobs.read_metric_folders(spark, root).collect())
    assert got == sorted([("a", 5.0, "t1", "h", "r"), ("b", 2.0, "t0", "h", "r"),
                          ("../b", 3.0, "t0", "h", "r")])
    for dirpath, _, files in os.walk(root):
        assert os.path.realpath(dirpath).startswith(os.path.realpath(root))
    many = [("a", float(k), "t2", "h", "r") for k in range(40)]
    sink(topic(many).repartition(4), 2)
    files = [f for f in os.listdir(os.path.join(root, "metric=a")) if f.startswith("part-")]
    assert len(files) == 4  # one from each task
    kept = [tuple(r) for r in jobs.read_metric_folders(spark, root).where("metricName = 'a'").collect()]
    assert sorted(kept) == sorted(many)


def test_compacted_partials_give_the_same_result(spark, scratch):
    from aqueduct.streaming import aggregates as agg
    root = data_path("odd")
    topic = spark.read.parquet(os.path.join(root, "metric_json_topic.parquet"))
    parts = topic.randomSplit([1.0, 1.0, 1.0], seed=3)
    path = os.path.join(scratch, "partials")
    from aqueduct.streaming.runner import write_batch
    for batch_id, part in enumerate(parts):
        write_batch(agg.minute_avg_partials(part), batch_id, path)
    before = normalized(agg.minute_avg_result(
        agg.read_partials(spark, path, agg.MINUTE_PARTIALS)).collect())
    agg.compact_partials(spark, path, agg.MINUTE_PARTIALS, agg.merge_minute_partials, through=1)
    after = agg.read_partials(spark, path, agg.MINUTE_PARTIALS)
    assert normalized(agg.minute_avg_result(after).collect()) == before
    assert normalized(agg.minute_avg_result(after).collect()) == normalized(duckdb_rows(
        jobs.MINUTE_AVG_STREAM_SQL, root, TABLES))
    hosts = os.path.join(scratch, "hosts")
    for batch_id, part in enumerate(parts):
        write_batch(agg.distinct_hosts_partials(part), batch_id, hosts)
    want = normalized(agg.distinct_hosts_result(
        agg.read_partials(spark, hosts, agg.HOST_PARTIALS)).collect())
    agg.compact_partials(spark, hosts, agg.HOST_PARTIALS, agg.merge_host_partials, through=2)
    assert normalized(agg.distinct_hosts_result(
        agg.read_partials(spark, hosts, agg.HOST_PARTIALS)).collect()) == want


def test_processing_time_trigger_runs_until_stopped(spark, scratch):
    from aqueduct.sources.topics import stream_topic_table
    from aqueduct.streaming import aggregates as agg
    from aqueduct.streaming.runner import run_stream
    root = data_path("sf0.001")
    stream = stream_topic_table(spark, os.path.join(root, "metric_json_topic.parquet"))
    path = os.path.join(scratch, "partials")
    query = run_stream(agg.partials_stream(stream, agg.minute_avg_partials, path),
                       os.path.join(scratch, "checkpoint"), processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = agg.minute_avg_result(agg.read_partials(spark, path, agg.MINUTE_PARTIALS))
    assert normalized(got.collect()) == normalized(duckdb_rows(jobs.MINUTE_AVG_STREAM_SQL, root,
                                                               TABLES))


def test_compacted_session_buckets_give_the_same_sessions(spark, scratch):
    from aqueduct.functions.columns import log_time
    from aqueduct.operators.sessions import bucket_summaries, session_rows
    from aqueduct.plans.logs import SESSIONS_SQL
    from aqueduct.streaming import aggregates as agg
    from aqueduct.streaming.runner import write_batch
    root = data_path("odd")
    logs_df = spark.read.parquet(os.path.join(root, "user_logs.parquet"))
    path = os.path.join(scratch, "sessions")
    for batch_id, part in enumerate(logs_df.randomSplit([1.0, 1.0, 1.0], seed=5)):
        rows = session_rows(part.withColumn("_time", log_time("timestamp")), "user_id", "_time",
                            "item_id", 1800)
        buckets, items = bucket_summaries(rows)
        write_batch(buckets, batch_id, f"{path}/buckets")
        write_batch(items, batch_id, f"{path}/items")
    want = normalized(duckdb_rows(SESSIONS_SQL, root, TABLES))
    assert normalized(agg.sessions_result(spark, path).collect()) == want
    agg.compact_sessions(spark, path, through=1)
    assert normalized(agg.sessions_result(spark, path).collect()) == want
