"""Recommendations: how many, which never, and from whose activity. The activity is made up."""

import random
from collections import defaultdict

import pytest

from aqueduct.operators.recommend import recommend
from aqueduct.plans import shop
from tests.conftest import data_path


def by_user(rows):
    found = defaultdict(list)
    for user, rank, item, score in sorted(map(tuple, rows)):
        found[user].append((rank, item, score))
    return found


@pytest.mark.parametrize("groups, users, items", [(2, 40, 30), (25, 12, 12)])
def test_first_items_come_from_the_users_own_group(spark, groups, users, items):
    draw = random.Random(5)
    seen = {f"g{g}u{u}": {f"g{g}i{i}" for i in draw.sample(range(items), draw.randrange(4, items - 2))} for g in range(groups) for u in range(users)}
    rows = [(u, i) for u, held in seen.items() for i in held] + [(None, "g0i0"), ("g0u0", None)]
    got = by_user(recommend(spark.createDataFrame(rows + rows[:50], "user string, item string"), "user", "item").collect())
    assert set(got) == set(seen) and all(len(r) == 10 for r in got.values())
    assert sum(r[0][1].split("i")[0] == u.split("u")[0] for u, r in got.items()) >= 0.9 * len(seen)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_each_user_gets_ten_new_items_or_all_that_are_left(spark, folder):
    root = data_path(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{root}/shop_logs.parquet").where("user_id is not null and item_id is not null").select("user_id", "item_id").distinct().collect()]
    seen, items = defaultdict(set), {i for _, i in rows}
    for user, item in rows:
        seen[user].add(item)
    got = by_user(shop.run_item_recommendations(spark, root).collect())
    assert set(got) == set(seen)
    for user, found in got.items():
        assert [r for r, _, _ in found] == list(range(1, min(10, len(items - seen[user])) + 1))
        assert len({i for _, i, _ in found} - seen[user]) == len(found) and [-s for _, _, s in found] == sorted(-s for _, _, s in found)


def test_few_items(spark):
    rows = [("a", "x"), ("a", "y"), ("b", "x"), ("c", "x"), ("c", "y"), ("c", "z")]
    got = by_user(recommend(spark.createDataFrame(rows, "user string, item string"), "user", "item").collect())
    assert {u: {i for _, i, _ in r} for u, r in got.items()} == {"a": {"z"}, "b": {"y", "z"}}


def test_rows_are_dealt_out_before_they_are_counted(spark, monkeypatch):
    dealt = []
    frame = type(spark.range(1))
    deal = frame.repartition
    monkeypatch.setattr(frame, "repartition", lambda rows, *keys: dealt.append(keys) or deal(rows, *keys))
    recommend(spark.createDataFrame([("a", "x"), ("b", "x"), ("b", "y")], "user string, item string"), "user", "item")
    assert dealt == [("user", "item"), ("place", "item"), ("user", "item")]
