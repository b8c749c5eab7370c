"""Jobs over a made-up log in which one user holds a third of all rows."""

import datetime as dt
import random

import pytest

from aqueduct.plans import logs
from aqueduct.plans.models import action_transitions

ACTIONS = ["view", "click", "purchase", " View", "SEARCH"]


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(17)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(6000):
        user = "hot" if i % 3 == 0 else f"u{rng.randrange(200):03d}"
        when = start + dt.timedelta(seconds=rng.randrange(0, 30 * 24 * 3600))
        text = when.strftime("%Y-%m-%d %H:%M:%S") if i % 5 else when.strftime(
            "%Y-%m-%dT%H:%M:%S.000Z")
        item = None if i % 7 == 0 else f"itm{rng.randrange(300)}"
        rows.append((user, text, rng.choice(ACTIONS), item))
    rows += rows[:50]  # exact repeats
    return rows, spark.createDataFrame(rows, "user_id string, timestamp string, action string, "
                                             "item_id string")


def _time(text):
    return dt.datetime.fromisoformat(text.replace("T", " ").replace(".000Z", ""))


def test_sessions_of_a_hot_user_match_brute_force(skewed):
    rows, df = skewed
    by_user = {}
    for user, text, _, item in rows:
        by_user.setdefault(user, []).append((_time(text), item))
    want = []
    for user, events in by_user.items():
        events.sort(key=lambda e: e[0])
        current = None
        for t, item in events:
            if current is None or t - current[2] > dt.timedelta(minutes=30):
                current = [user, t, t, 0, set()]
                want.append(current)
            current[2] = t
            current[3] += 1
            if item is not None:
                current[4].add(item)
    want = sorted((u, s, e, n, len(items)) for u, s, e, n, items in want)
    got = sorted(tuple(r) for r in logs.sessions(df).collect())
    assert got == want


def test_last_action_and_distinct_items_of_a_hot_user(skewed):
    rows, df = skewed
    hot = [(t, a.strip().lower(), i) for u, t, a, i in rows if u == "hot"]
    latest = max(_time(t) for t, _, _ in hot)
    want_action = min(a for t, a, _ in hot if _time(t) == latest)
    got = {r.user_id: r for r in logs.last_action_per_user(df).collect()}["hot"]
    assert (got.last_time, got.last_action) == (latest, want_action)
    items = {r.user_id: r.unique_items for r in logs.unique_items_per_user(df).collect()}
    assert items["hot"] == len({i for _, _, i in hot if i is not None})


def test_transitions_of_a_hot_user_follow_time_order(skewed):
    rows, df = skewed
    hot = sorted((_time(t), a.strip().lower(), i is not None) for u, t, a, i in rows
                 if u == "hot")
    want = sorted((prev[1], cur[1]) for prev, cur in zip(hot, hot[1:]))
    got = sorted((r.prev_action, r.action)
                 for r in action_transitions(df).where("user_id = 'hot'").collect())
    assert got == want
