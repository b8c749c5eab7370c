"""Mended messages, keyed book tables, and what a load of readings would change."""

import json

import pytest

from aqueduct.functions.json import with_metric_json
from aqueduct.plans import book_keys, incoming, recovery
from aqueduct.schemas import METRIC_FIELDS, TOPIC_RECORD
from tests.conftest import data_path
from tests.oracle import assert_same_rows, normalized

FOLDERS = ["sf0.001", "odd"]


def refuse(text):
    raise ValueError(text)


def is_number(value):
    return isinstance(value, (int, float)) and not isinstance(value, bool)


def mended(payload):
    """The five values of a message that is rejected but can be mended, else None."""
    try:
        pairs = json.loads(bytes(payload).decode(), object_pairs_hook=lambda p: ("object", p), parse_constant=refuse)
    except (TypeError, ValueError):
        return None
    if not isinstance(pairs, tuple):
        return None
    exact, texts = dict(pairs[1]), [n for n in METRIC_FIELDS if n != "value"]
    if all(isinstance(exact.get(n), str) for n in texts) and is_number(exact.get("value")):
        return None
    found = {n: [v for k, v in pairs[1] if k.lower() == n.lower()] for n in METRIC_FIELDS}
    if any(len(v) != 1 for v in found.values()) or not all(isinstance(found[n][0], str) for n in texts):
        return None
    value = found["value"][0]
    if isinstance(value, str):
        try:
            value = json.loads(value, parse_constant=refuse) if value == value.strip(" \t\r\n") else None
        except ValueError:
            return None
    return tuple(float(value) if n == "value" else found[n][0] for n in METRIC_FIELDS) if is_number(value) else None


def check_recovery(spark, topic, folder):
    split = recovery.recover_rejected(topic, folder)
    want = [(r.partition, r.offset, *m) for r in topic.collect() if (m := mended(r.value))]
    assert normalized(map(tuple, split.accepted.collect())) == normalized(want)
    sent = with_metric_json(spark.read.parquet(f"{folder}/topic"), "value", [])
    assert normalized(map(tuple, sent.collect())) == normalized([(True, *w[2:]) for w in want])
    return want, split.rejected.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_given_messages_are_mended_once(spark, scratch, folder):
    check_recovery(spark, spark.read.parquet(data_path(f"{folder}/metric_json_topic.parquet")), scratch)


def test_only_case_and_quotes_are_mended(spark, scratch):
    # Messages made up for this test.
    rest = '"timestamp": "t", "host": "h", "region": "r"'
    good = ['{"metricName": "m", "value": "1.5e1", %s}', '{"METRICNAME": "m", "Value": 2, %s}', '{"metricname": "", "value": "-0", "more": {"value": 1}, %s}']
    bad = ['{"metricName": "m", "value": 1, %s}', '{"metricName": "m", "value": " 1", %s}', '{"metricName": "m", "value": "01", %s}', '{"metricName": "m", "value": "1", "Value": 1, %s}',
           '{"metricName": "m", "value": "1", "value": "1", %s}', '{"metricName": null, "value": "1", %s}', '{"metricName": "m", "value": true, %s}', '{"metricName": "m", "value": "NaN", %s}',
           '{"metricName": "m", "value": "1", %s} x', '[{"metricName": "m", "value": "1", %s}]', '{"metricName": 1, "value": 1, %s}', '{"value": "1", %s}']
    payloads = [(text % rest).encode() for text in good + bad] + [None, b"", b"\xff", b"{}"]
    topic = spark.createDataFrame([(None, p, "t", 0, i, None, 0) for i, p in enumerate(payloads)], TOPIC_RECORD)
    want, rejected = check_recovery(spark, topic, scratch)
    assert [w[1] for w in want] == [0, 1, 2] and rejected == len(payloads) - len(good) - 1
    with pytest.raises(Exception, match="(?i)exists"):
        recovery.recover_rejected(topic, scratch)


@pytest.mark.parametrize("folder", FOLDERS)
def test_each_book_has_one_row_and_keeps_its_sales(spark, scratch, folder):
    root = data_path(folder)
    for _ in range(2):
        assert_same_rows(book_keys.run_normalize_with_keys(spark, root, scratch), book_keys.NORMALIZE_WITH_KEYS_SQL, root, ["book_wide"])
    books, sales, other, lost = (spark.read.parquet(f"{scratch}/{n}") for n in ["books", "sales", "books_not_chosen", "rows_without_book"])
    assert sales.join(books, "book_id").count() == sales.count()
    wide = spark.read.parquet(f"{root}/book_wide.parquet")
    assert books.count() + other.count() == wide.where("book_id is not null").select("book_id", *book_keys.BOOK_VALUES).distinct().count()
    assert lost.count() == wide.where("book_id is null").distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_incoming_readings_against_the_store(spark, folder):
    root = data_path(folder)
    found = incoming.run_compare_with_store(spark, root)
    assert_same_rows(found, incoming.COMPARE_WITH_STORE_SQL, root, ["air_readings", "air_store"])
    store = spark.read.parquet(f"{root}/air_store.parquet")
    assert {tuple(r) for r in incoming.compare_with_store(store, store).select("status", "changed_columns").distinct().collect()} == {("unchanged", None)}
    with pytest.raises(ValueError):
        incoming.compare_with_store(store.drop("no2"), store)
