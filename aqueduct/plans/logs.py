"""User activity logs: per-user reports, sessions, retention and item rankings.

The log has four nullable strings: user_id, timestamp, action and item_id. The per-user reports
keep the timestamp as text (its greatest value is a text comparison). Time-based jobs parse it
as UTC when it reads 'yyyy-MM-dd HH:mm:ss' (optionally with a 1 to 6 digit fraction) or
'yyyy-MM-ddTHH:mm:ss.SSSZ'; any other text gives no time. Actions compare after trimming spaces
and lower-casing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.functions.columns import iso_week_monday, log_time, normalized_action, utc_date
from aqueduct.operators.caching import cached_reports
from aqueduct.operators.pagerank import bipartite_pagerank
from aqueduct.operators.ranking import top_n
from aqueduct.operators.sessions import sessionize
from aqueduct.schemas import LOG_ACTIONS, USER_LOG
from aqueduct.session import job_folder
from aqueduct.sinks.files import read_split, write_split
from aqueduct.sources.files import read_csv_with_header


def load_logs(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, tables.USER_LOGS)


def read_logs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Activity-log CSV files with a header; the four declared strings bind by position."""
    return read_csv_with_header(spark, path, USER_LOG)


def with_time(logs: DataFrame) -> DataFrame:
    return logs.withColumn("time", log_time("timestamp"))


# ---- per-user reports -------------------------------------------------------------------------

def actions_per_user(logs: DataFrame) -> DataFrame:
    """Rows per user_id, repeats and rows with null fields included."""
    return logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))


def unique_items_per_user(logs: DataFrame) -> DataFrame:
    """Exact distinct non-null item_id per user (0 when all are null).

    Spark plans the distinct count as a (user, item) de-duplication followed by a per-user
    count, so a user with a huge history is spread over tasks by item.
    """
    return logs.groupBy("user_id").agg(F.count_distinct("item_id").alias("unique_items"))


def most_recent_action_per_user(logs: DataFrame) -> DataFrame:
    """Greatest timestamp text per user, by binary text comparison ('n/a' beats any date)."""
    return logs.groupBy("user_id").agg(F.max("timestamp").alias("most_recent_action"))


def unique_items_per_user_approx(logs: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct items per user, for logs too large for exact counting.

    One aggregation of mergeable HyperLogLog sketches (2^lg_k buckets, about 0.8% relative
    error at lg_k 14), with no de-duplication shuffle. The sketches count small sets exactly
    before switching to estimation, so users with few items get exact counts.
    """
    return logs.groupBy("user_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("item_id", lg_k)).alias("approx_items"))


def user_log_reports(logs: DataFrame) -> DataFrame:
    """Action count, exact distinct items and greatest timestamp text per user, computed as
    three reports over one cached scan of the log, which is released afterwards."""
    parts = cached_reports(logs, {
        "count": actions_per_user,
        "unique_items": unique_items_per_user,
        "most_recent_action": most_recent_action_per_user,
    })
    columns = {"count": "bigint", "unique_items": "bigint", "most_recent_action": "string"}
    stacked = None
    for name, part in parts.items():
        shaped = part.select("user_id", *[
            (F.col(c) if c == name else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
        stacked = shaped if stacked is None else stacked.unionByName(shaped)
    return stacked.groupBy("user_id").agg(*[F.max(c).alias(c) for c in columns])


def action_counts_per_user(logs: DataFrame) -> DataFrame:
    """Per user, one count per known action; ``other`` counts unknown and null actions."""
    action = normalized_action("action")
    known = F.coalesce(action.isin(*LOG_ACTIONS), F.lit(False))
    return logs.groupBy("user_id").agg(
        *[F.count(F.when(action == a, 1)).alias(a) for a in LOG_ACTIONS],
        F.count(F.when(~known, 1)).alias("other"))


def last_action_per_user(logs: DataFrame) -> DataFrame:
    """The latest parsed time of each user and the action at that time (the smallest action
    name when several rows share it).

    One aggregation of ``min(struct(-time, action))``: the minimum orders by latest time, then
    smallest action, and it is computed with partial aggregation like any other minimum.
    """
    timed = (with_time(logs).where(F.col("user_id").isNotNull() & F.col("time").isNotNull()
                                   & F.col("action").isNotNull()))
    best = timed.groupBy("user_id").agg(F.min(F.struct(
        (-F.unix_micros("time")).alias("t"), normalized_action("action").alias("a"))).alias("m"))
    return best.select("user_id", F.timestamp_micros(-F.col("m.t")).alias("last_time"),
                       F.col("m.a").alias("last_action"))


def daily_active_users(logs: DataFrame) -> DataFrame:
    """Distinct users and rows per UTC day, over rows with a user and a time."""
    timed = with_time(logs).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    return timed.groupBy(utc_date("time").alias("day")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("actions"))


def top_items_by_users(logs: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` items acted on by the most distinct users, ties by item_id."""
    users = (logs.where(F.col("item_id").isNotNull() & F.col("user_id").isNotNull())
             .groupBy("item_id").agg(F.count_distinct("user_id").alias("users")))
    return top_n(users, [F.col("users").desc(), F.col("item_id").asc()], n).select(
        "rank", "item_id", "users")


def item_conversion(logs: DataFrame) -> DataFrame:
    """Views, purchases and purchases per view for each item with a view or a purchase."""
    action = normalized_action("action")
    counts = (logs.where(F.col("item_id").isNotNull()).groupBy("item_id")
              .agg(F.count(F.when(action == "view", 1)).alias("views"),
                   F.count(F.when(action == "purchase", 1)).alias("purchases")))
    return (counts.where((F.col("views") + F.col("purchases")) > 0)
            .withColumn("conversion", F.when(F.col("views") > 0,
                                             F.col("purchases") / F.col("views"))))


def sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per user, split by ``gap_minutes`` of inactivity, over rows with a time."""
    return sessionize(with_time(logs), "user_id", "time", "item_id", gap_minutes * 60)


def weekly_retention(logs: DataFrame) -> DataFrame:
    """Of the users first seen in each ISO week (Monday, UTC), how many are active each week
    after, weeks_after 0 included.

    Works on distinct (user, week) pairs, at most one per user and week whatever the volume.
    """
    timed = with_time(logs).where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    active = timed.select("user_id", iso_week_monday(utc_date("time")).alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    weeks = (active.join(cohorts, "user_id")
             .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                     .alias("weeks_after"))
             .groupBy("cohort_week", "weeks_after").agg(F.count(F.lit(1)).alias("active_users")))
    return weeks.join(sizes, "cohort_week").select("cohort_week", "weeks_after", "cohort_users",
                                                   "active_users")


def user_item_pagerank(logs: DataFrame, damping: float = 0.85,
                       tolerance: float = 1e-10) -> DataFrame:
    """PageRank of items over the undirected graph linking users to the items they acted on."""
    scores = bipartite_pagerank(logs, "user_id", "item_id", damping=damping, tolerance=tolerance)
    return scores.where(F.col("side") == 1).select(F.col("id").alias("item_id"), "score")


@dataclass
class Quarantine:
    good: DataFrame
    bad: DataFrame


def classify_rows(logs: DataFrame) -> DataFrame:
    """Every row with ``reason``: the first failing check of user_id, time and action, or null."""
    reason = (F.when(F.col("user_id").isNull(), "user_id")
              .when(log_time("timestamp").isNull(), "timestamp")
              .when(F.col("action").isNull() | (F.trim("action") == ""), "action"))
    return logs.withColumn("reason", reason)


def quarantine_bad_rows(logs: DataFrame, folder: str) -> Quarantine:
    """Write good and bad rows apart in one pass over the log, under ``folder``."""
    spark = logs.sparkSession
    status = F.when(F.col("reason").isNull(), "good").otherwise("bad")
    rows = classify_rows(logs).withColumn("status", status)
    write_split(rows, folder)
    return Quarantine(good=read_split(spark, folder, "good", rows.schema).drop("reason"),
                      bad=read_split(spark, folder, "bad", rows.schema))


# ---- jobs over a folder of tables -----------------------------------------------------------

def run_actions_per_user(spark: SparkSession, root: str) -> DataFrame:
    return actions_per_user(load_logs(spark, root))


def run_unique_items_per_user(spark: SparkSession, root: str) -> DataFrame:
    return unique_items_per_user(load_logs(spark, root))


def run_most_recent_action_per_user(spark: SparkSession, root: str) -> DataFrame:
    return most_recent_action_per_user(load_logs(spark, root))


def run_user_log_reports(spark: SparkSession, root: str) -> DataFrame:
    return user_log_reports(load_logs(spark, root))


def run_unique_items_per_user_approx(spark: SparkSession, root: str) -> DataFrame:
    return unique_items_per_user_approx(load_logs(spark, root))


def run_action_counts_per_user(spark: SparkSession, root: str) -> DataFrame:
    return action_counts_per_user(load_logs(spark, root))


def run_last_action_per_user(spark: SparkSession, root: str) -> DataFrame:
    return last_action_per_user(load_logs(spark, root))


def run_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active_users(load_logs(spark, root))


def run_top_items_by_users(spark: SparkSession, root: str) -> DataFrame:
    return top_items_by_users(load_logs(spark, root))


def run_item_conversion(spark: SparkSession, root: str) -> DataFrame:
    return item_conversion(load_logs(spark, root))


def run_sessions(spark: SparkSession, root: str) -> DataFrame:
    return sessions(load_logs(spark, root))


def run_weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    return weekly_retention(load_logs(spark, root))


def run_user_item_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return user_item_pagerank(load_logs(spark, root))


def run_quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    """Split the log into good and bad rows in a new folder; returns the bad rows."""
    return quarantine_bad_rows(load_logs(spark, root), job_folder(spark, "log_quarantine")).bad


# ---- reference SQL (DuckDB) over a view named user_logs --------------------------------------

# The parsed UTC time of a log row, as in aqueduct.functions.columns.log_time.
LOG_TIME_SQL = (
    "case when regexp_full_match(timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?') "
    "then try_cast(timestamp as timestamp) "
    "when regexp_full_match(timestamp, "
    "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z') "
    "then try_cast(replace(replace(timestamp, 'T', ' '), 'Z', '') as timestamp) end")
_TIMED = (f"(select *, {LOG_TIME_SQL} as ts, lower(trim(action)) as a from user_logs) t")

ACTIONS_PER_USER_SQL = "select user_id, count(*) as count from user_logs group by 1"
UNIQUE_ITEMS_PER_USER_SQL = (
    "select user_id, count(distinct item_id) as unique_items from user_logs group by 1")
MOST_RECENT_ACTION_PER_USER_SQL = (
    "select user_id, max(timestamp) as most_recent_action from user_logs group by 1")
USER_LOG_REPORTS_SQL = """
select user_id, count(*) as count, count(distinct item_id) as unique_items,
       max(timestamp) as most_recent_action
from user_logs group by 1"""
READ_CSV_BY_POSITION_SQL = "select user_id, timestamp, action, item_id from user_logs"
ACTION_COUNTS_PER_USER_SQL = "select user_id, " + ", ".join(
    f"count(*) filter (where a = '{a}') as {a}" for a in LOG_ACTIONS) + \
    ", count(*) filter (where a is null or a not in (" + ", ".join(
        f"'{a}'" for a in LOG_ACTIONS) + f")) as other from {_TIMED} group by 1"
LAST_ACTION_PER_USER_SQL = f"""
with t as (select user_id, ts, a from {_TIMED}
           where user_id is not null and ts is not null and action is not null),
m as (select user_id, max(ts) as last_time from t group by 1)
select t.user_id, m.last_time, min(t.a) as last_action
from t join m on t.user_id = m.user_id and t.ts = m.last_time group by 1, 2"""
DAILY_ACTIVE_USERS_SQL = f"""
select cast(ts as date) as day, count(distinct user_id) as active_users, count(*) as actions
from {_TIMED} where user_id is not null and ts is not null group by 1"""
TOP_ITEMS_BY_USERS_SQL = """
select cast(row_number() over (order by users desc, item_id) as int) as rank, item_id, users
from (select item_id, count(distinct user_id) as users from user_logs
      where item_id is not null and user_id is not null group by 1)
order by users desc, item_id limit 25"""
ITEM_CONVERSION_SQL = f"""
select item_id, views, purchases, case when views > 0 then purchases / views end as conversion
from (select item_id, count(*) filter (where a = 'view') as views,
             count(*) filter (where a = 'purchase') as purchases
      from {_TIMED} where item_id is not null group by 1)
where views + purchases > 0"""
SESSIONS_SQL = f"""
with t as (select user_id, ts, item_id from {_TIMED}
           where user_id is not null and ts is not null),
f as (select *, case when ts - lag(ts) over (partition by user_id order by ts)
                     <= interval 30 minutes then 0 else 1 end as new from t),
s as (select *, sum(new) over (partition by user_id order by ts
                               range between unbounded preceding and current row) as sid from f)
select user_id, min(ts) as session_start, max(ts) as session_end, count(*) as events,
       count(distinct item_id) as distinct_items
from s group by user_id, sid"""
WEEKLY_RETENTION_SQL = f"""
with w as (select distinct user_id, cast(date_trunc('week', ts) as date) as week
           from {_TIMED} where user_id is not null and ts is not null),
c as (select user_id, min(week) as cohort_week from w group by 1),
n as (select cohort_week, count(*) as cohort_users from c group by 1)
select c.cohort_week, cast((w.week - c.cohort_week) / 7 as int) as weeks_after,
       n.cohort_users, count(*) as active_users
from w join c using (user_id) join n using (cohort_week) group by 1, 2, 3"""
QUARANTINE_BAD_ROWS_SQL = f"""
select user_id, timestamp, action, item_id,
       case when user_id is null then 'user_id' when ts is null then 'timestamp'
            else 'action' end as reason
from {_TIMED}
where user_id is null or ts is null or action is null or trim(action) = ''"""
