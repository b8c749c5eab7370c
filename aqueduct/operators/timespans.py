"""Questions about what follows within a span of time, answered in slices of time.

The rows of a key that may hold a large part of the table are cut into slices as long as the span or
longer. What follows a row within the span lies in its slice or the next, so later rows are copied into
the slice before theirs, and no task needs a key's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sliced(rows: DataFrame, time: str, length: int, reach: int) -> DataFrame:
    """Rows with ``_slice`` and ``_own``; those in the first ``reach`` of a slice also stand in the one before, not as its own."""
    here = F.floor(F.col(time) / length)
    before = F.when(F.col(time) - here * length <= reach, F.struct((here - 1).alias("_slice"), F.lit(False).alias("_own")))
    return rows.withColumn("_at", F.explode(F.array_compact(F.array(F.struct(here.alias("_slice"), F.lit(True).alias("_own")), before)))).select(*rows.columns, "_at.*")


def without_follow_up(events: DataFrame, keys: list[str], time: str, follows: str, within: int) -> DataFrame:
    """The distinct (keys, time) of events for which no event that ``follows`` comes within ``within``, both ends included.

    ``time`` is a whole number, such as microseconds; ``follows`` a boolean column that tells the events
    that are waited for from those that wait.
    """
    rows = _sliced(events.select(*keys, time, follows).distinct(), time, within, within)
    ahead = Window.partitionBy(*keys, "_slice").orderBy(time).rangeBetween(Window.currentRow, Window.unboundedFollowing)
    rows = rows.withColumn("_next", F.min(F.when(F.col(follows), F.col(time))).over(ahead))
    return rows.where(F.col("_own") & ~F.col(follows) & (F.col("_next").isNull() | (F.col("_next") - F.col(time) > within))).select(*keys, time)


def peak_within(events: DataFrame, key: str, time: str, span: int, slice_length: int) -> DataFrame:
    """Per key: rows, the most rows in any [t, t + span) that starts at one of its times, and the first such t.

    ``slice_length``, at least ``span``, is how much time one task looks at together.
    """
    counted = events.groupBy(key, time).agg(F.count("*").alias("_rows"))
    ahead = Window.partitionBy(key, "_slice").orderBy(time).rangeBetween(Window.currentRow, span - 1)
    rows = _sliced(counted, time, slice_length, span).withColumn("_within", F.sum("_rows").over(ahead)).where("_own")
    best = rows.groupBy(key).agg(F.sum("_rows").alias("rows"), F.max(F.struct("_within", (-F.col(time)).alias("_start"))).alias("_best"))
    return best.select(key, "rows", F.col("_best._within").alias("peak"), (-F.col("_best._start")).alias("start"))


def latest_within(events: DataFrame, key: str, time: str, values: list[str], within: int, slice_length: int) -> DataFrame:
    """For each distinct (key, time), the latest known of each of ``values`` at that time or up to ``within`` before.

    Nulls tell nothing, and the greatest counts where several values share a time. One task looks at a key's
    times of one slice; what is known at each slice's end, one row a slice, is carried on into the next ones.
    """
    seen = [F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(time).alias("at"), F.col(v).alias("value")))).alias(v) for v in values]
    points = events.groupBy(key, time, F.floor(F.col(time) / slice_length).alias("_slice")).agg(*seen)
    so_far = Window.partitionBy(key, "_slice").orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Structs are ordered by time first, so the greatest is the latest.
    points = points.select(key, time, "_slice", *[F.max(v).over(so_far).alias(v) for v in values])
    ends = points.groupBy(key, "_slice").agg(*[F.max(v).alias(v) for v in values])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(key, "_slice", *[F.max(v).over(earlier).alias(f"_before_{v}") for v in values])
    points = points.join(carried, [key, "_slice"], "left")
    known = {v: F.coalesce(v, f"_before_{v}") for v in values}
    return points.select(key, time, *[F.when(F.col(time) - c["at"] <= within, c["value"]).alias(v) for v, c in known.items()])
