"""Listener profiles: one lifetime summary row per listener."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.plans.base import measures, report
from soundcheck.plans.churn import churn_events
from soundcheck.sources.catalog import Catalog


@report
def user_lifetime_summary(t: Catalog) -> DataFrame:
    """First and last play, plays, revenue, skip rate, artists heard and churn count per listener."""
    ts = F.col("listen_start_ts")
    plays = t.sessions.groupBy("user_id").agg(
        F.min(ts).alias("first_play_ts"),
        F.max(ts).alias("last_play_ts"),
        *measures("sessions", "revenue", "skip_rate"),
        F.count_distinct("artist_id").alias("distinct_artists"),
    )
    churns = churn_events(t).where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("event_id").alias("churns")
    )
    return plays.join(churns, "user_id", "left").select(
        "user_id", "first_play_ts", "last_play_ts", "sessions", "revenue", "skip_rate", "distinct_artists",
        F.coalesce(F.col("churns"), F.lit(0)).alias("churns"),
    )


USER_LIFETIME_SUMMARY_SQL = """
WITH p AS (SELECT user_id, min(listen_start_ts) AS first_play_ts, max(listen_start_ts) AS last_play_ts,
                  count(*)::BIGINT AS sessions, coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue,
                  avg(skipped::INT) AS skip_rate, count(DISTINCT artist_id)::BIGINT AS distinct_artists
           FROM listening_sessions GROUP BY 1),
c AS (SELECT user_id, count(DISTINCT event_id) AS churns FROM subscription_events WHERE event_type = 'churn' GROUP BY 1)
SELECT p.*, coalesce(c.churns, 0)::BIGINT AS churns FROM p LEFT JOIN c USING (user_id)
"""
