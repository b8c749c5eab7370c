"""Shop activity: funnels, carts left behind, recommendations, and how much goes on at once.

The shop's log has the columns and the accepted times of the activity log in
:mod:`aqueduct.plans.logs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aqueduct import tables
from aqueduct.functions.columns import log_time, normalized_action, utc_date
from aqueduct.operators.recommend import recommend
from aqueduct.operators.running import running_totals
from aqueduct.operators.sessions import bucket_summaries, numbered_buckets, session_rows
from aqueduct.operators.timespans import peak_within, without_follow_up
from aqueduct.plans.logs import LOG_TIME_SQL, sessions
from aqueduct.session import checkpoint_root

STEPS = ["view", "add_to_cart", "purchase"]


def session_steps(logs: DataFrame, gap_seconds: int) -> DataFrame:
    """Distinct (_u user, _s session, item_id, action, _t micros) of the rows with one of ``STEPS``
    and an item. Rows without either still count for where a session ends."""
    timed = logs.select("user_id", log_time("timestamp").alias("time"),
                        F.struct("item_id", normalized_action("action").alias("action")).alias("step"))
    rows = session_rows(timed, "user_id", "time", "step", gap_seconds)
    buckets, _ = bucket_summaries(rows)
    sessions = numbered_buckets(buckets, gap_seconds).select("_u", "_b", "_s")
    steps = rows.select("_u", "_b", "_t", "_i.item_id", "_i.action")
    steps = steps.where(F.col("item_id").isNotNull() & F.col("action").isin(STEPS)).distinct()
    return steps.join(sessions, ["_u", "_b"]).select("_u", "_s", "item_id", "action", "_t")


def view_cart_purchase_funnel(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per viewed item, the distinct users who viewed it, then put it in the cart, then bought it,
    each step strictly later than the one before and in the same session.

    The earliest time at which a user completes a step decides the next one, so each step is an
    aggregation and a join on (user, session, item); the steps are checkpointed, as three read them.
    """
    checkpoint_root(logs.sparkSession)
    steps = session_steps(logs, gap_minutes * 60).checkpoint()
    key = ["_u", "_s", "item_id"]
    reached, users = None, None
    for number, action in enumerate(STEPS, 1):
        rows = steps.where(F.col("action") == action)
        if reached is not None:
            rows = rows.join(reached, key).where(F.col("_t") > F.col("since"))
        reached = rows.groupBy(*key).agg(F.min("_t").alias("since"))
        here = reached.select("item_id", "_u", F.lit(number).alias("step"))
        users = here if users is None else users.union(here)
    furthest = users.groupBy("item_id", "_u").agg(F.max("step").alias("step"))
    return furthest.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("viewed"), F.count(F.when(F.col("step") >= 2, 1)).alias("carted"),
        F.count(F.when(F.col("step") >= 3, 1)).alias("purchased"))


SECOND, DAY = 1_000_000, 86_400_000_000  # in microseconds


def cart_events(logs: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id, time in microseconds, bought) of carts and purchases, and one row without
    ids that holds the latest time of all rows with a user, an item and a time."""
    rows = logs.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()).select(
        "user_id", "item_id", F.unix_micros(log_time("timestamp")).alias("time"), normalized_action("action").alias("action"))
    rows = rows.where(F.col("time").isNotNull())
    carts = rows.where(F.col("action").isin("add_to_cart", "purchase")).select("user_id", "item_id", "time", (F.col("action") == "purchase").alias("bought"))
    none = F.lit(None).cast("string")
    latest = rows.agg(F.max("time").alias("time")).select(none.alias("user_id"), none.alias("item_id"), "time", F.lit(False).alias("bought"))
    return carts.distinct().union(latest)


def abandoned_carts(events: DataFrame, hours: int = 24) -> DataFrame:
    """user_id, item_id and cart_time of items put in the cart and not bought within ``hours``.

    ``events`` are those of :func:`cart_events`, of one or several parts of a log. Carts for which the
    time isn't over yet at the latest time of the log are left out.
    """
    span = hours * 3600 * SECOND
    latest = events.where(F.col("user_id").isNull()).agg(F.max("time")).first()[0]
    left = without_follow_up(events.where(F.col("user_id").isNotNull()), ["user_id", "item_id"], "time", "bought", span)
    return left.where(F.lit(latest).cast("long") - F.col("time") >= span).select("user_id", "item_id", F.timestamp_micros("time").alias("cart_time"))


def peak_concurrent_sessions(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per UTC day with an open session, the most sessions open at one moment and the first such moment.

    Starts and ends are summed up in the order of time. A session that runs past midnight also marks the
    midnights it spans, where it is open already.
    """
    spans = sessions(logs, gap_minutes).select(F.unix_micros("session_start").alias("first"), F.unix_micros("session_end").alias("last"))
    first_day, last_day = (F.floor(F.col(c) / DAY) for c in ("first", "last"))
    midnights = F.when(last_day > first_day, F.transform(F.sequence(first_day + 1, last_day), lambda d: F.struct((d * DAY).alias("at"), F.lit(0).alias("change"))))
    ends = F.array(F.struct(F.col("first").alias("at"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("at"), F.lit(-1).alias("change")))
    changes = spans.select(F.inline(F.concat(ends, F.coalesce(midnights, F.slice(ends, 1, 0))))).groupBy("at").agg(F.sum("change").alias("change"))
    open_ = running_totals(changes, [F.asc("at")], {"open": F.col("change")}).where("open > 0")
    best = open_.groupBy(utc_date(F.timestamp_micros("at")).alias("day")).agg(F.max(F.struct("open", (-F.col("at")).alias("at"))).alias("peak"))
    return best.select("day", F.col("peak.open").alias("peak_sessions"), F.timestamp_micros(-F.col("peak.at")).alias("peak_time"))


def peak_rate_per_user(logs: DataFrame, seconds: int = 60) -> DataFrame:
    """Per user, all distinct rows with a time, the most within ``seconds``, and when the first such span starts."""
    rows = logs.select("user_id", "timestamp", "action", "item_id").distinct().select("user_id", F.unix_micros(log_time("timestamp")).alias("time"))
    rows = rows.where(F.col("user_id").isNotNull() & F.col("time").isNotNull())
    peaks = peak_within(rows, "user_id", "time", seconds * SECOND, 60 * seconds * SECOND)
    return peaks.select("user_id", F.col("rows").alias("actions"), F.col("peak").alias("peak_actions"), F.timestamp_micros("start").alias("peak_start"))


def run_item_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten items for each user that they haven't acted on, from what users with similar activity acted on."""
    return recommend(tables.load(spark, root, tables.SHOP_LOGS), "user_id", "item_id").select("user_id", "rank", "item_id", "score")


def run_peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    return peak_concurrent_sessions(tables.load(spark, root, tables.SHOP_LOGS))


def run_peak_rate_per_user(spark: SparkSession, root: str) -> DataFrame:
    return peak_rate_per_user(tables.load(spark, root, tables.SHOP_LOGS))


def run_view_cart_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    return view_cart_purchase_funnel(tables.load(spark, root, tables.SHOP_LOGS))


# Reference SQL (DuckDB) over a view named shop_logs.
VIEW_CART_PURCHASE_FUNNEL_SQL = f"""
with t as (select user_id, item_id, lower(trim(action)) as a, {LOG_TIME_SQL} as ts from shop_logs),
f as (select *, case when ts - lag(ts) over (partition by user_id order by ts)
                     <= interval 30 minutes then 0 else 1 end as new
      from t where user_id is not null and ts is not null),
s as (select *, sum(new) over (partition by user_id order by ts
                               range between unbounded preceding and current row) as sid from f),
p as (select v.item_id, v.user_id, c.user_id as carter, b.user_id as buyer
      from s v
      left join s c on c.a = 'add_to_cart' and c.user_id = v.user_id and c.sid = v.sid
                       and c.item_id = v.item_id and c.ts > v.ts
      left join s b on b.a = 'purchase' and b.user_id = c.user_id and b.sid = c.sid
                       and b.item_id = c.item_id and b.ts > c.ts
      where v.a = 'view' and v.item_id is not null)
select item_id, count(distinct user_id) as viewed, count(distinct carter) as carted,
       count(distinct buyer) as purchased
from p group by 1"""
ABANDONED_CARTS_SQL = f"""
with t as (select user_id, item_id, lower(trim(action)) as a, {LOG_TIME_SQL} as ts from shop_logs where user_id is not null and item_id is not null)
select distinct user_id, item_id, ts as cart_time from t c
where a = 'add_to_cart' and ts <= (select max(ts) from t) - interval 24 hours
  and not exists (select 1 from t b where b.a = 'purchase' and b.user_id = c.user_id and b.item_id = c.item_id
                                      and b.ts >= c.ts and b.ts <= c.ts + interval 24 hours)"""
PEAK_CONCURRENT_SESSIONS_SQL = f"""
with t as (select distinct user_id, ts from (select user_id, {LOG_TIME_SQL} as ts from shop_logs) where user_id is not null and ts is not null),
f as (select *, case when ts - lag(ts) over (partition by user_id order by ts) <= interval 30 minutes then 0 else 1 end as new from t),
n as (select *, sum(new) over (partition by user_id order by ts) as s from f),
s as (select min(ts) as a, max(ts) as z from n group by user_id, s),
m as (select a as moment from s union select unnest(generate_series(date_trunc('day', a) + interval 1 day, z, interval 1 day)) from s),
c as (select moment, (select count(*) from s where a <= moment) - (select count(*) from s where z < moment) as open from m)
select moment::date as day, max(open) as peak_sessions, arg_max(moment, (open, -epoch_us(moment))) as peak_time from c where open > 0 group by 1"""
PEAK_RATE_PER_USER_SQL = f"""
with t as (select user_id, {LOG_TIME_SQL} as ts from (select distinct * from shop_logs) where user_id is not null),
w as (select user_id, ts, count(*) over (partition by user_id order by ts range between current row and interval 59999999 microseconds following) as n
      from t where ts is not null)
select user_id, count(*) as actions, max(n) as peak_actions, min(ts) filter (where n = top) as peak_start
from (select *, max(n) over (partition by user_id) as top from w) group by 1"""
