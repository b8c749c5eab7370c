import os

from aqueduct.sinks.files import read_split, write_csv, write_split
from aqueduct.sinks.topics import kafka_sink_options
from aqueduct.sources.cassandra import cassandra_options
from aqueduct.sources.files import read_csv_headerless, read_csv_with_header
from aqueduct.sources.topics import kafka_source_options


def test_kafka_source_reads_from_the_earliest_offset_and_tolerates_lost_data():
    options = kafka_source_options("broker:9092", "metrics", group_id="g1")
    assert options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "metrics",
                       "startingOffsets": "earliest", "failOnDataLoss": "false",
                       "kafka.group.id": "g1"}
    assert "kafka.group.id" not in kafka_source_options("b", "t")
    assert kafka_source_options("b", "t", max_offsets_per_trigger=1000)[
        "maxOffsetsPerTrigger"] == "1000"
    assert kafka_sink_options("b", "out") == {"kafka.bootstrap.servers": "b", "topic": "out"}


def test_cassandra_options_name_keyspace_and_table():
    assert cassandra_options("air", "readings", {"x": "1"}) == {
        "keyspace": "air", "table": "readings", "x": "1"}


def test_csv_round_trip_keeps_nulls_empty_text_and_spaces(spark, scratch):
    # Made-up text values: empty, spaced, quoted, separators and non-ASCII characters.
    rows = [("a", " x ", None), ("", "", 'q,"z"'), (None, "ü 名", ""), ("  ", "b\tc", "d;e")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = os.path.join(scratch, "plain")
    write_csv(df, path, header=False)
    back = read_csv_headerless(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    with_header = os.path.join(scratch, "header")
    write_csv(df.toDF("c", "b", "a"), with_header, header=True)
    bound = read_csv_with_header(spark, with_header, df.schema)
    assert sorted(map(tuple, bound.collect()), key=str) == sorted(rows, key=str)


def test_split_write_keeps_each_row_once(spark, scratch):
    df = spark.range(10).selectExpr("id", "if(id % 3 = 0, 'bad', 'good') as status")
    path = os.path.join(scratch, "split")
    write_split(df, path)
    good = sorted(r.id for r in read_split(spark, path, "good", df.schema).collect())
    bad = sorted(r.id for r in read_split(spark, path, "bad", df.schema).collect())
    assert bad == [0, 3, 6, 9] and good == [1, 2, 4, 5, 7, 8]


def test_keyed_folders_replace_only_the_keys_in_a_batch(spark, scratch):
    from aqueduct.sinks.keyed import write_history_by_key, write_latest_by_key
    from aqueduct.sources.files import read_csv_headerless
    schema = "k string, v double"
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("../c", 3.0)], schema)
    second = spark.createDataFrame([("a", 4.0)], schema)
    latest = os.path.join(scratch, "latest")
    write_latest_by_key(first, "k", latest, "key")
    write_latest_by_key(second, "k", latest, "key")
    got = sorted(tuple(r) for r in read_csv_headerless(spark, latest, schema).select("k", "v")
                 .collect())
    assert got == [("../c", 3.0), ("a", 4.0), ("b", 2.0)]
    history = os.path.join(scratch, "history")
    for batch_id, df in [(0, first), (1, second), (1, second)]:
        write_history_by_key(df, batch_id, "k", history, "key")
    kept = read_csv_headerless(spark, history, schema).select("k", "v")
    assert sorted(tuple(r) for r in kept.collect()) == \
        [("../c", 3.0), ("a", 1.0), ("a", 4.0), ("b", 2.0)]
    for dirpath, _, _ in os.walk(scratch):
        assert os.path.realpath(dirpath).startswith(os.path.realpath(scratch))


def test_strict_json_flattening_fails_on_a_rejected_message(spark):
    import pytest
    from pyspark.errors import PySparkException
    from pyspark.sql import functions as F

    from aqueduct.plans.metrics import flatten_json_strict
    # Made-up messages: one valid reading, then one with a quoted value.
    good = '{"metricName":"a","value":1,"timestamp":"t","host":"h","region":"r"}'

    def topic(values):
        return (spark.createDataFrame([(v,) for v in values], "v string")
                .select(F.col("v").cast("binary").alias("value"), F.lit(0).alias("partition"),
                        F.monotonically_increasing_id().alias("offset"),
                        F.current_timestamp().alias("timestamp")))
    assert flatten_json_strict(topic([good])).count() == 1
    with pytest.raises(PySparkException):
        flatten_json_strict(topic([good, '{"metricName":"a","value":"1"}'])).collect()
