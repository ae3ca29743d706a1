"""Churn: churn events by tier and month, engagement in the days before churn, event-type
summary, signup cohorts and dated tier periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import bucket_order, bucketize, elapsed_days, year_month
from soundcheck.operators.joins import band_join
from soundcheck.operators.windows import share_of_total
from soundcheck.plans.base import div, measures, report, rows
from soundcheck.plans.revenue import distinct_events
from soundcheck.sources.catalog import Catalog

# Right-closed windows of whole days before a churn, (0,14] .. (60,90], and their labels.
CHURN_WINDOW_EDGES = (0, 14, 30, 45, 60, 90)
CHURN_WINDOW_LABELS = ("0-14d", "15-30d", "31-45d", "46-60d", "61-90d")


def churn_events(t: Catalog) -> DataFrame:
    """Rows with event type exactly ``churn`` (repeated rows kept)."""
    return t.events.where(F.col("event_type") == "churn")


@report
def churn_by_tier(t: Catalog) -> DataFrame:
    """Churn events (not users) by the tier left, with each tier's share."""
    counts = (
        churn_events(t).where(F.col("from_tier").isNotNull())
        .groupBy("from_tier").agg(rows().alias("churns"))
    )
    return share_of_total(counts, "churns").orderBy("from_tier")


CHURN_BY_TIER_SQL = """
SELECT from_tier, count(*)::BIGINT AS churns, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM subscription_events WHERE event_type = 'churn' AND from_tier IS NOT NULL GROUP BY 1 ORDER BY 1
"""


@report
def churn_by_month(t: Catalog, year: int = 2024) -> DataFrame:
    """Churn events per month of one calendar year; empty months are absent.

    The year is a timestamp range, so file statistics can skip other years.
    """
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    ts = F.col("event_ts")
    return (
        churn_events(t)
        .where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
        .groupBy(year_month(ts).alias("year_month"))
        .agg(rows().alias("churns"))
        .orderBy("year_month")
    )


CHURN_BY_MONTH_SQL = """
SELECT strftime(event_ts, '%Y-%m') AS year_month, count(*)::BIGINT AS churns FROM subscription_events
WHERE event_type = 'churn' AND year(event_ts) = 2024 GROUP BY 1 ORDER BY 1
"""


def pre_churn_pairs(t: Catalog, min_days: int, max_days: int) -> DataFrame:
    """Every (play, churn) pair of one user whose whole-day gap lies in ``[min_days, max_days]``,
    with the gap as ``days``.  A play pairs once with each churn it precedes in range."""
    plays = t.sessions.where(F.col("listen_start_ts").isNotNull()).select(
        "user_id", "listen_start_ts", "skipped", "listen_seconds"
    )
    churns = churn_events(t).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "user_id", "event_ts"
    )
    pairs = band_join(plays, churns, "user_id", "listen_start_ts", "event_ts", min_days, max_days)
    return pairs.withColumn("days", elapsed_days("listen_start_ts", "event_ts"))


@report
def pre_churn_engagement(t: Catalog) -> DataFrame:
    """Plays, skip rate and listen length in day windows before each churn of the same listener.

    Counts (play, churn) pairs, with no correction for window width; day 0 is excluded.
    """
    pairs = pre_churn_pairs(t, 1, 90).withColumn(
        "churn_window", bucketize("days", CHURN_WINDOW_EDGES, CHURN_WINDOW_LABELS)
    )
    return (
        pairs.where(F.col("churn_window").isNotNull())
        .groupBy("churn_window")
        .agg(*measures("sessions", "skip_rate", "avg_listen"))
        .select(bucket_order("churn_window", CHURN_WINDOW_LABELS).alias("sort_order"), "churn_window",
                "sessions", "skip_rate", "avg_listen")
        .orderBy("sort_order")
    )


_PAIRS_SQL = """
SELECT s.skipped, s.listen_seconds,
       floor(date_diff('microsecond', s.listen_start_ts, c.event_ts) / 86400000000.0)::BIGINT AS d
FROM listening_sessions s JOIN subscription_events c ON c.user_id = s.user_id
WHERE c.event_type = 'churn' AND c.event_ts IS NOT NULL AND s.listen_start_ts IS NOT NULL
"""

PRE_CHURN_ENGAGEMENT_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
b AS (SELECT *, CASE WHEN d > 0 AND d <= 14 THEN 1 WHEN d > 14 AND d <= 30 THEN 2 WHEN d > 30 AND d <= 45 THEN 3
                     WHEN d > 45 AND d <= 60 THEN 4 WHEN d > 60 AND d <= 90 THEN 5 END AS sort_order FROM p)
SELECT sort_order::INT AS sort_order, ['0-14d', '15-30d', '31-45d', '46-60d', '61-90d'][sort_order] AS churn_window,
       count(*)::BIGINT AS sessions, avg(skipped::INT) AS skip_rate, avg(listen_seconds) AS avg_listen
FROM b WHERE sort_order IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


@report
def pre_churn_change(t: Catalog, days: int = 30) -> DataFrame:
    """Change in plays and skip rate between days 1..``days`` and ``days``+1..2·``days`` before churn."""
    pairs = pre_churn_pairs(t, 1, 2 * days)
    recent = F.col("days") <= days
    skip = F.col("skipped").cast("int")
    agg = pairs.agg(
        F.count_if(recent).alias("recent_sessions"),
        F.count_if(~recent).alias("prior_sessions"),
        F.avg(F.when(recent, skip)).alias("recent_skip_rate"),
        F.avg(F.when(~recent, skip)).alias("prior_skip_rate"),
    )
    return agg.select(
        "recent_sessions",
        "prior_sessions",
        ((div(F.col("recent_sessions"), F.col("prior_sessions")) - 1) * 100).alias("session_change_pct"),
        "recent_skip_rate",
        "prior_skip_rate",
        ((F.col("recent_skip_rate") - F.col("prior_skip_rate")) * 100).alias("skip_change_pp"),
    )


PRE_CHURN_CHANGE_SQL = f"""
WITH p AS ({_PAIRS_SQL}),
a AS (SELECT count(*) FILTER (WHERE d BETWEEN 1 AND 30) AS r, count(*) FILTER (WHERE d BETWEEN 31 AND 60) AS pr,
             avg(skipped::INT) FILTER (WHERE d BETWEEN 1 AND 30) AS rs,
             avg(skipped::INT) FILTER (WHERE d BETWEEN 31 AND 60) AS ps FROM p)
SELECT r::BIGINT AS recent_sessions, pr::BIGINT AS prior_sessions,
       CASE WHEN pr = 0 THEN NULL ELSE (r::DOUBLE / pr - 1) * 100 END AS session_change_pct,
       rs AS recent_skip_rate, ps AS prior_skip_rate, (rs - ps) * 100 AS skip_change_pp
FROM a
"""


@report
def subscription_event_summary(t: Catalog) -> DataFrame:
    """Per event type as stored: events, distinct users, share of all users, and the events
    and users coming from the Free tier."""
    n_users = t.users.agg(rows()).scalar()
    free = F.col("from_tier") == "Free"
    return (
        t.events.groupBy("event_type")
        .agg(
            rows().alias("events"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(free).alias("free_events"),
            F.count_distinct(F.when(free, F.col("user_id"))).alias("free_users"),
        )
        .select("event_type", "events", "users", div(F.col("users"), n_users).alias("user_share"),
                "free_events", "free_users")
        .orderBy("event_type")
    )


SUBSCRIPTION_EVENT_SUMMARY_SQL = """
SELECT event_type, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users,
       CASE WHEN (SELECT count(*) FROM users) = 0 THEN NULL
            ELSE count(DISTINCT user_id)::DOUBLE / (SELECT count(*) FROM users) END AS user_share,
       count(*) FILTER (WHERE from_tier = 'Free')::BIGINT AS free_events,
       count(DISTINCT CASE WHEN from_tier = 'Free' THEN user_id END)::BIGINT AS free_users
FROM subscription_events GROUP BY 1 ORDER BY 1
"""


@report
def signup_cohort_churn(t: Catalog, days: int = 90) -> DataFrame:
    """Per signup month: new subscribers and how many churned within ``days`` of signing up.

    A user's signup is their earliest ``signup`` event; replays count once.
    """
    ev = distinct_events(t).where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    signups = ev.where(F.col("event_type") == "signup").groupBy("user_id").agg(F.min("event_ts").alias("signup_ts"))
    churns = ev.where(F.col("event_type") == "churn").select("user_id", F.col("event_ts").alias("churn_ts"))
    window_end = F.col("signup_ts") + F.make_dt_interval(days=F.lit(days))
    early = (
        signups.join(churns, "user_id", "inner")
        .where((F.col("churn_ts") > F.col("signup_ts")) & (F.col("churn_ts") <= window_end))
        .select("user_id").distinct().withColumn("_churned", F.lit(True))
    )
    return (
        signups.join(early, "user_id", "left")
        .groupBy(year_month("signup_ts").alias("year_month"))
        .agg(rows().alias("signups"), F.count("_churned").alias("churned"))
        .withColumn("churn_rate", div(F.col("churned"), F.col("signups")))
        .orderBy("year_month")
    )


SIGNUP_COHORT_CHURN_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM subscription_events WHERE user_id IS NOT NULL),
s AS (SELECT user_id, min(event_ts) AS st FROM e WHERE event_type = 'signup' GROUP BY 1),
c AS (SELECT DISTINCT s.user_id FROM s JOIN e ON e.user_id = s.user_id AND e.event_type = 'churn'
      AND e.event_ts > s.st AND e.event_ts <= s.st + INTERVAL 90 DAY)
SELECT strftime(s.st, '%Y-%m') AS year_month, count(*)::BIGINT AS signups, count(c.user_id)::BIGINT AS churned,
       count(c.user_id)::DOUBLE / count(*) AS churn_rate
FROM s LEFT JOIN c USING (user_id) GROUP BY 1 ORDER BY 1
"""


def event_tier() -> F.Column:
    """Tier a subscription event leaves the user on: Free after a churn, else ``to_tier``."""
    return F.when(F.lower(F.col("event_type")) == "churn", F.lit("Free")).otherwise(F.col("to_tier"))


@report
def user_tier_history(t: Catalog) -> DataFrame:
    """Each subscriber's tier as dated periods: every event opens a period that lasts until
    the user's next event (ordered by time, then event id)."""
    ev = distinct_events(t).where(F.col("user_id").isNotNull())
    order = Window.partitionBy("user_id").orderBy("event_ts", "event_id")
    return ev.select(
        "event_id", "user_id", "event_type", event_tier().alias("tier"),
        F.col("event_ts").alias("valid_from"),
        F.lead("event_ts").over(order).alias("valid_to"),
    )


USER_TIER_HISTORY_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM subscription_events WHERE user_id IS NOT NULL)
SELECT event_id, user_id, event_type, CASE WHEN lower(event_type) = 'churn' THEN 'Free' ELSE to_tier END AS tier,
       event_ts AS valid_from, lead(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS valid_to
FROM e
"""
