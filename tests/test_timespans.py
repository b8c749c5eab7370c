"""What follows within a span of time, running totals and places nearby, against plain loops."""

import math
import random

from pyspark.sql import functions as F

from aqueduct.operators.running import running_totals
from aqueduct.operators.sphere import near_places
from aqueduct.operators.timespans import peak_within, without_follow_up


def test_follow_ups_equal_a_plain_search(spark):
    draw = random.Random(1)
    rows = [(draw.choice("ab"), draw.randrange(400), draw.random() < 0.3) for _ in range(120)]
    got = without_follow_up(spark.createDataFrame(rows + rows[:9], "k string, t long, end boolean"), ["k"], "t", "end", 10).collect()
    want = {(k, t) for k, t, end in rows if not end and not any(e and j == k and t <= u <= t + 10 for j, u, e in rows)}
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_peaks_equal_a_plain_count(spark):
    draw = random.Random(2)
    rows = [(draw.choice("ab"), draw.randrange(-300, 900)) for _ in range(300)] + [("c", 5)] * 4
    got = peak_within(spark.createDataFrame(rows, "k string, t long"), "k", "t", 20, 60).collect()
    for k, n, peak, start in got:
        times = [t for j, t in rows if j == k]
        counts = {t: sum(t <= u < t + 20 for u in times) for t in times}
        assert (n, peak, start) == (len(times), max(counts.values()), min(t for t in times if counts[t] == max(counts.values())))
    assert len(got) == 3


def test_running_totals_over_many_ranges(spark):
    draw = random.Random(3)
    rows = [(k, draw.choice([1, 2, 3, None])) for k in range(2000)]
    draw.shuffle(rows)
    got = running_totals(spark.createDataFrame(rows, "k long, v int"), [F.desc("k")], {"n": F.lit(1), "sum": F.col("v")}).collect()
    total = 0
    for place, (k, v, n, upto) in enumerate(sorted(map(tuple, got), reverse=True), 1):
        total += v or 0
        assert (n, upto) == (place, total)
    assert place == 2000
    assert running_totals(spark.createDataFrame([], "k long"), [F.asc("k")], {"n": F.lit(1)}).collect() == []


def test_places_nearby_equal_all_pairs(spark):
    draw = random.Random(4)
    places = [(draw.uniform(50, 50.4), draw.uniform(-0.3, 0.3)) for _ in range(60)]
    places += [(10.0, 179.99), (10.0, -179.99), (89.99, 0.0), (89.99, 180.0), (-90.0, 5.0), (None, 1.0)]
    got = {tuple(r) for r in near_places(spark.createDataFrame(places + places[:5], "lat double, lon double"), "lat", "lon", 10).collect()}

    def km(a, b):
        x, y = ([math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)), math.sin(math.radians(p))] for p, q in (a, b))
        return 2 * 6371 * math.asin(math.dist(x, y) / 2)
    assert got == {(*a, *b) for a in places for b in places if None not in a + b and km(a, b) <= 10}
    assert (10.0, 179.99, 10.0, -179.99) in got and (89.99, 0.0, 89.99, 180.0) in got
