"""Subscriptions over time: the tier in force at each play, and how long subscribers stay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import elapsed_days
from soundcheck.operators.joins import as_of_join
from soundcheck.plans.base import report, rows
from soundcheck.sources.catalog import Catalog


def is_event(kind: str) -> Column:
    """Whether a subscription event is of the given type; some clients send types in capitals."""
    return F.lower("event_type") == kind


def tier_after() -> Column:
    """The tier that a subscription event leaves its user with."""
    return F.when(is_event("churn"), F.lit("Free")).otherwise(F.col("to_tier"))


@report
def tier_mismatch_plays(t: Catalog) -> DataFrame:
    """Plays credited under another tier than their listener's subscription at that moment.

    The latest subscription event at or before the play decides.  Such plays carry the wrong revenue,
    or an event is missing.  Copies of a play give one row.
    """
    events = t.events.select("user_id", "event_ts", "event_id", tier_after().alias("tier_in_force"))
    plays = t.sessions.where(F.col("subscription_tier").isNotNull()).select(
        "session_id", "user_id", "listen_start_ts", "subscription_tier", "estimated_revenue_usd")
    found = as_of_join(plays, events, "user_id", "listen_start_ts", "event_ts", tie="event_id")
    return found.where(F.col("subscription_tier") != F.col("tier_in_force")).select(*plays.columns, "tier_in_force", "event_id").distinct()


TIER_MISMATCH_PLAYS_SQL = """
WITH p AS (SELECT DISTINCT session_id, user_id, listen_start_ts, subscription_tier, estimated_revenue_usd FROM listening_sessions),
f AS (SELECT p.*, arg_max({'tier': CASE WHEN lower(e.event_type) = 'churn' THEN 'Free' ELSE e.to_tier END, 'event_id': e.event_id},
                          {'ts': e.event_ts, 'id': e.event_id}) AS latest
      FROM p JOIN subscription_events e ON e.user_id = p.user_id AND e.event_ts <= p.listen_start_ts
      GROUP BY ALL)
SELECT session_id, user_id, listen_start_ts, subscription_tier, estimated_revenue_usd, latest.tier AS tier_in_force, latest.event_id
FROM f WHERE subscription_tier <> latest.tier
"""


@report
def subscription_survival(t: Catalog) -> DataFrame:
    """Kaplan-Meier curve per signup tier: the share of subscribers still there after each number of days.

    Those who have not left count as at risk up to the latest event, so recent signups do not lower the
    curve.  A user's first signup and the first churn after it count.
    """
    events = t.events.where(F.col("user_id").isNotNull())
    signups = (
        events.where(is_event("signup")).groupBy("user_id")
        .agg(F.min(F.struct("event_ts", "event_id", F.col("to_tier").alias("tier"))).alias("signup"))
        .select("user_id", F.col("signup.event_ts").alias("since"), "signup.tier").where(F.col("tier").isNotNull())
    )
    churns = events.where(is_event("churn")).select("user_id", F.col("event_ts").alias("until"))
    left = signups.join(churns, "user_id").where(F.col("until") > F.col("since")).groupBy("user_id").agg(F.min("until").alias("until"))
    latest = t.events.agg(F.max("event_ts")).scalar()
    lengths = (
        signups.join(left, "user_id", "left")
        .groupBy("tier", elapsed_days("since", F.coalesce("until", latest)).cast("int").alias("day"))
        .agg(rows().alias("users"), F.count("until").alias("churned"))
    )
    longer = Window.partitionBy("tier").orderBy(F.col("day").desc())
    so_far = Window.partitionBy("tier").orderBy("day")
    return (
        lengths.withColumn("at_risk", F.sum("users").over(longer)).where(F.col("churned") > 0)
        .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
        .select("tier", "day", "at_risk", "churned", "survival").orderBy("tier", "day")
    )


SUBSCRIPTION_SURVIVAL_SQL = """
WITH e AS (SELECT * FROM subscription_events WHERE user_id IS NOT NULL),
s AS (SELECT DISTINCT ON (user_id) user_id, event_ts AS since, to_tier AS tier FROM e
      WHERE lower(event_type) = 'signup' ORDER BY user_id, event_ts, event_id),
d AS (SELECT s.user_id, s.tier, s.since, min(c.event_ts) AS until
      FROM s LEFT JOIN e c ON c.user_id = s.user_id AND lower(c.event_type) = 'churn' AND c.event_ts > s.since
      WHERE s.tier IS NOT NULL GROUP BY 1, 2, 3),
l AS (SELECT tier, until IS NOT NULL AS gone,
             (epoch_us(coalesce(until, (SELECT max(event_ts) FROM subscription_events))) - epoch_us(since)) // 86400000000 AS day FROM d),
r AS (SELECT g.tier, g.day, g.churned, (SELECT count(*) FROM l WHERE l.tier = g.tier AND l.day >= g.day) AS at_risk
      FROM (SELECT tier, day, count(*) AS churned FROM l WHERE gone GROUP BY 1, 2) g)
SELECT tier, day::INT AS day, at_risk, churned, product(1 - churned / at_risk) OVER (PARTITION BY tier ORDER BY day) AS survival FROM r
"""
