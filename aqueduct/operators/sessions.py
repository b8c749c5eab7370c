"""Gap-based sessions without gathering a user's whole history into one task.

A session ends where the next time of the same user is more than ``gap`` after the previous one.
Times are first bucketed into intervals of width ``gap``: two times in one bucket are less than
``gap`` apart, so a bucket never splits and only its first and last time matter. Sessions are
then found over the sequence of a user's non-empty buckets, which is bounded by the time span
divided by the gap, not by the number of rows: a user holding a third of all rows still yields
at most one bucket row per gap interval. Every other step is a plain aggregation.

Rows are dealt out by bucket before they are aggregated. A task that scans may read any number of them,
all with different keys, and would hold a summary of each in memory.

Most sessions of a batch begin and end within one slice of ``SLICE`` buckets, so the task that has the
user's rows of that slice counts them whole. Only sessions that reach the first or last bucket of a slice
may go on in the next one, and are put together from buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Buckets in a slice. More leave fewer sessions at its ends; fewer spread a busy user over more tasks.
SLICE = 24


def session_rows(events: DataFrame, user: str, time: str, item: str | None,
                 gap_seconds: int) -> DataFrame:
    """Rows reduced to (_u, _t micros, _i item, _b bucket); null users and times dropped."""
    if gap_seconds <= 0:
        raise ValueError("gap_seconds must be positive")
    gap = gap_seconds * 1_000_000
    rows = (events.where(F.col(user).isNotNull() & F.col(time).isNotNull())
            .select(F.col(user).alias("_u"), F.unix_micros(F.col(time)).alias("_t"),
                    (F.col(item) if item else F.lit(None).cast("string")).alias("_i")))
    return rows.withColumn("_b", F.floor(F.col("_t") / gap))


def bucket_summaries(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable per-(user, bucket) summaries: first and last time and row count, and the
    distinct (user, bucket, item) triples. Summaries of disjoint inputs merge by min, max and
    sum, and by a distinct union, which lets a stream build them batch by batch."""
    rows = rows.repartition("_u", "_b")
    buckets = rows.groupBy("_u", "_b").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"),
                                           F.count(F.lit(1)).alias("_n"))
    items = rows.where(F.col("_i").isNotNull()).select("_u", "_b", "_i").distinct()
    return buckets, items


def merge_buckets(buckets: DataFrame) -> DataFrame:
    """Bucket summaries of disjoint inputs merged into one per (user, bucket)."""
    return buckets.repartition("_u", "_b").groupBy("_u", "_b").agg(F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
                                           F.sum("_n").alias("_n"))


def merge_bucket_summaries(buckets: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    return merge_buckets(buckets), items.select("_u", "_b", "_i").repartition("_u", "_b").distinct()


def numbered_buckets(buckets: DataFrame, gap_seconds: int) -> DataFrame:
    """The summaries with _s, the number of the user's session that each bucket is part of."""
    order = Window.partitionBy("_u").orderBy("_b")
    starts = F.coalesce(F.col("_lo") - F.lag("_hi").over(order) > gap_seconds * 1_000_000, F.lit(True))
    return (buckets.withColumn("_new", starts.cast("int"))
            .withColumn("_s", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))


def sessions_from_buckets(buckets: DataFrame, items: DataFrame, user: str,
                          gap_seconds: int) -> DataFrame:
    """Sessions from per-(user, bucket) summaries; the only window runs over bucket rows."""
    numbered = numbered_buckets(buckets, gap_seconds)
    sessions = numbered.groupBy("_u", "_s").agg(F.min("_lo").alias("_start"),
                                                F.max("_hi").alias("_end"),
                                                F.sum("_n").alias("events"))
    distinct_items = (items.join(numbered.select("_u", "_b", "_s"), ["_u", "_b"])
                      .groupBy("_u", "_s").agg(F.count_distinct("_i").alias("distinct_items")))
    joined = sessions.join(distinct_items, ["_u", "_s"], "left")
    return joined.select(
        F.col("_u").alias(user), F.timestamp_micros("_start").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"), F.col("events").cast("bigint"),
        F.coalesce(F.col("distinct_items"), F.lit(0)).cast("bigint").alias("distinct_items"))


def numbered_in_slices(rows: DataFrame, gap_seconds: int) -> DataFrame:
    """Rows with _slice, _s, the number of their session in the user's slice, _new, whether they are its
    first, and _open, whether it reaches the slice's first or last bucket."""
    rows = rows.withColumn("_slice", F.floor(F.col("_b") / SLICE))
    whole = Window.partitionBy("_u", "_slice")
    # With _i in the order, all that is read from these rows needs the same columns, and Spark shuffles them once.
    order = whole.orderBy("_t", "_i")
    starts = F.coalesce(F.col("_t") - F.lag("_t").over(order) > gap_seconds * 1_000_000, F.lit(True))
    rows = (rows.withColumn("_new", starts)
            .withColumn("_s", F.count_if("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    first = (F.col("_s") == 1) & (F.min("_b").over(whole) == F.col("_slice") * SLICE)
    last = (F.col("_s") == F.max("_s").over(whole)) & (F.max("_b").over(whole) == F.col("_slice") * SLICE + SLICE - 1)
    return rows.withColumn("_open", first | last)


def sessions_in_slices(rows: DataFrame, user: str) -> DataFrame:
    """Sessions whose rows are all in one slice, as from :func:`numbered_in_slices`."""
    # The rows are sorted by session anyway; summing them by groupBy would also hold hash tables in memory.
    session = Window.partitionBy("_u", "_slice", "_s")
    new_item = F.coalesce(F.col("_i") != F.lag("_i").over(session.orderBy("_i")), F.col("_i").isNotNull())
    totals = rows.withColumn("_new_item", new_item).select(
        "_u", "_t", "_new", F.max("_t").over(session).alias("_end"), F.count(F.lit(1)).over(session).alias("events"),
        F.count_if("_new_item").over(session).alias("distinct_items"))
    return totals.where("_new").select(
        F.col("_u").alias(user), F.timestamp_micros("_t").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"), "events", "distinct_items")


def sessionize(events: DataFrame, user: str, time: str, item: str | None = None,
               gap_seconds: int = 30 * 60) -> DataFrame:
    """One row per session: user, session_start, session_end, events (rows, repeats included)
    and distinct_items (distinct non-null ``item``). Rows with a null user or time are ignored."""
    rows = numbered_in_slices(session_rows(events, user, time, item, gap_seconds), gap_seconds)
    buckets, items = bucket_summaries(rows.where("_open"))
    return sessions_in_slices(rows.where("not _open"), user).unionByName(sessions_from_buckets(buckets, items, user, gap_seconds))
