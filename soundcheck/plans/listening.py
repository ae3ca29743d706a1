"""Listening behaviour: engagement figures, monthly plays, seasonality, tiers, weekdays,
devices, weekend uplift, monthly active listeners and long-form tier measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.functions.columns import MONTH_ABBRS, WEEKDAYS, in_list_flag, month_abbr, round_even, year_month
from soundcheck.operators.reshape import order_by_domain, reindex_domain, unpivot_measures
from soundcheck.operators.windows import pct_vs_mean
from soundcheck.plans.base import div, final_measures, measured_plays, measures, report, rows
from soundcheck.sources.catalog import Catalog

PAID_TIERS = ("Premium", "Family", "Student")


@report
def listening_kpis(t: Catalog) -> DataFrame:
    """Whole-table engagement: plays, mean listen length, skip rate and discovery rate."""
    return measured_plays(t).agg(*final_measures("sessions", "avg_listen", "skip_rate", "discovery"))


LISTENING_KPIS_SQL = """
SELECT count(*)::BIGINT AS sessions, avg(listen_seconds) AS avg_listen, avg(skipped::INT) AS skip_rate,
       avg(new_artist_discovered::INT) AS discovery
FROM listening_sessions
"""


@report
def monthly_sessions(t: Catalog) -> DataFrame:
    """Plays and play revenue per calendar month; months without plays are absent."""
    return (
        measured_plays(t).where(F.col("listen_start_ts").isNotNull())
        .groupBy(year_month("listen_start_ts").alias("year_month"))
        .agg(*final_measures("sessions", "revenue"))
        .orderBy("year_month")
    )


MONTHLY_SESSIONS_SQL = """
SELECT strftime(listen_start_ts, '%Y-%m') AS year_month, count(*)::BIGINT AS sessions,
       coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue
FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


@report
def seasonality(t: Catalog) -> DataFrame:
    """Plays per month of the year pooled over all years, against the mean of the observed months."""
    counts = (
        measured_plays(t).where(F.col("listen_start_ts").isNotNull())
        .groupBy(month_abbr("listen_start_ts").alias("month_abbr"))
        .agg(*final_measures("sessions"))
    )
    return order_by_domain(pct_vs_mean(counts, "sessions"), "month_abbr", MONTH_ABBRS).select(
        "sort_order", "month_abbr", "sessions", "pct_vs_avg")


SEASONALITY_SQL = """
WITH m AS (SELECT month(listen_start_ts)::INT AS sort_order, strftime(listen_start_ts, '%b') AS month_abbr,
                  count(*)::BIGINT AS sessions
           FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1, 2)
SELECT sort_order, month_abbr, sessions, (sessions / avg(sessions) OVER () - 1) * 100 AS pct_vs_avg
FROM m ORDER BY 1
"""


def _by_tier(t: Catalog) -> DataFrame:
    return measured_plays(t).where(F.col("subscription_tier").isNotNull()).groupBy(
        F.col("subscription_tier").alias("tier")
    )


@report
def tier_engagement(t: Catalog) -> DataFrame:
    """Skip rate, mean listen length and plays per play-time tier."""
    return _by_tier(t).agg(*final_measures("skip_rate", "avg_listen", "sessions")).orderBy("tier")


TIER_ENGAGEMENT_SQL = """
SELECT subscription_tier AS tier, avg(skipped::INT) AS skip_rate, avg(listen_seconds) AS avg_listen,
       count(*)::BIGINT AS sessions
FROM listening_sessions WHERE subscription_tier IS NOT NULL GROUP BY 1 ORDER BY 1
"""


@report
def tier_stats(t: Catalog) -> DataFrame:
    """Plays, mean listen, skip rate and revenue per play-time tier, measures to 2 places."""
    agg = _by_tier(t).agg(*final_measures("sessions", "avg_listen", "skip_rate", "revenue"))
    return agg.select(
        "tier", "sessions", *[round_even(c, 2).alias(c) for c in ("avg_listen", "skip_rate", "revenue")]
    ).orderBy("tier")


TIER_STATS_SQL = """
SELECT subscription_tier AS tier, count(*)::BIGINT AS sessions,
       round_even(avg(listen_seconds) * 100, 0) / 100 AS avg_listen,
       round_even(avg(skipped::INT) * 100, 0) / 100 AS skip_rate,
       round_even(coalesce(sum(estimated_revenue_usd), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM listening_sessions WHERE subscription_tier IS NOT NULL GROUP BY 1 ORDER BY 1
"""


@report
def tier_measures_long(t: Catalog) -> DataFrame:
    """Per-tier play measures reshaped to ``(tier, metric, value)`` rows, as chart series."""
    names = ("sessions", "revenue", "skip_rate", "avg_listen", "discovery")
    wide = _by_tier(t).agg(*final_measures(*names))
    return unpivot_measures(wide, ["tier"], names).orderBy("tier", "metric")


TIER_MEASURES_LONG_SQL = """
WITH w AS (
  SELECT subscription_tier AS tier, count(*)::DOUBLE AS sessions,
         coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue, avg(skipped::INT) AS skip_rate,
         avg(listen_seconds) AS avg_listen, avg(new_artist_discovered::INT) AS discovery
  FROM listening_sessions WHERE subscription_tier IS NOT NULL GROUP BY 1)
SELECT tier, metric, value FROM w
UNPIVOT INCLUDE NULLS (value FOR metric IN (sessions, revenue, skip_rate, avg_listen, discovery))
ORDER BY 1, 2
"""


def _weekday_counts(t: Catalog) -> DataFrame:
    return (
        measured_plays(t).where(F.col("session_weekday").isin(list(WEEKDAYS)))
        .groupBy(F.col("session_weekday").alias("weekday"))
        .agg(*final_measures("sessions"))
    )


@report
def weekday_sessions(t: Catalog) -> DataFrame:
    """Plays per stored weekday name: seven rows from Monday (null when a day has no plays)
    and a Saturday/Sunday weekend flag.  The weekday is not recomputed from the timestamp."""
    return reindex_domain(_weekday_counts(t), "weekday", WEEKDAYS).select(
        "sort_order", "weekday", "sessions", in_list_flag("weekday", ["Saturday", "Sunday"]).alias("is_weekend")
    ).orderBy("sort_order")


WEEKDAY_SESSIONS_SQL = """
WITH d AS (SELECT * FROM (VALUES (1, 'Monday'), (2, 'Tuesday'), (3, 'Wednesday'), (4, 'Thursday'),
                                 (5, 'Friday'), (6, 'Saturday'), (7, 'Sunday')) v(sort_order, weekday)),
c AS (SELECT session_weekday AS weekday, count(*)::BIGINT AS sessions FROM listening_sessions GROUP BY 1)
SELECT d.sort_order::INT AS sort_order, d.weekday, c.sessions, d.weekday IN ('Saturday', 'Sunday') AS is_weekend
FROM d LEFT JOIN c USING (weekday) ORDER BY 1
"""


@report
def weekend_uplift(t: Catalog, days: Sequence[str] = ("Friday", "Saturday", "Sunday")) -> DataFrame:
    """Mean plays of the stated weekend day names against the other weekday names, minus one.

    Day names with no plays count as 0.
    """
    unknown = set(days) - set(WEEKDAYS)
    if unknown:
        raise ValueError(f"not day names: {sorted(unknown)}")
    per_day = reindex_domain(_weekday_counts(t), "weekday", WEEKDAYS).withColumn(
        "sessions", F.coalesce(F.col("sessions"), F.lit(0))
    )
    weekend = F.col("weekday").isin(list(days))
    n_weekend, n_other = len(set(days)), len(WEEKDAYS) - len(set(days))
    agg = per_day.agg(
        div(F.sum(F.when(weekend, F.col("sessions")).otherwise(0)), F.lit(n_weekend)).alias("weekend_avg"),
        div(F.sum(F.when(~weekend, F.col("sessions")).otherwise(0)), F.lit(n_other)).alias("weekday_avg"),
    )
    return agg.withColumn("uplift", div(F.col("weekend_avg"), F.col("weekday_avg")) - 1)


WEEKEND_UPLIFT_SQL = """
WITH d AS (SELECT * FROM (VALUES ('Monday'), ('Tuesday'), ('Wednesday'), ('Thursday'), ('Friday'),
                                 ('Saturday'), ('Sunday')) v(weekday)),
c AS (SELECT d.weekday, count(s.session_weekday) AS n FROM d LEFT JOIN listening_sessions s
      ON s.session_weekday = d.weekday GROUP BY 1),
a AS (SELECT avg(n) FILTER (WHERE weekday IN ('Friday', 'Saturday', 'Sunday'))::DOUBLE AS weekend_avg,
             avg(n) FILTER (WHERE weekday NOT IN ('Friday', 'Saturday', 'Sunday'))::DOUBLE AS weekday_avg FROM c)
SELECT weekend_avg, weekday_avg, CASE WHEN weekday_avg = 0 THEN NULL ELSE weekend_avg / weekday_avg - 1 END AS uplift
FROM a
"""


@report
def device_profile(t: Catalog) -> DataFrame:
    """Plays, mean listen, skip rate and revenue per device type (to 2 places), busiest first."""
    agg = (
        t.sessions.join(t.devices.select("device_id", "device_type"), "device_id", "inner")
        .groupBy("device_type")
        .agg(*measures("sessions", "avg_listen", "skip_rate", "revenue"))
    )
    return agg.select(
        "device_type", "sessions", *[round_even(c, 2).alias(c) for c in ("avg_listen", "skip_rate", "revenue")]
    ).orderBy(F.col("sessions").desc(), "device_type")


DEVICE_PROFILE_SQL = """
SELECT d.device_type, count(*)::BIGINT AS sessions,
       round_even(avg(s.listen_seconds) * 100, 0) / 100 AS avg_listen,
       round_even(avg(s.skipped::INT) * 100, 0) / 100 AS skip_rate,
       round_even(coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE * 100, 0) / 100 AS revenue
FROM listening_sessions s JOIN devices d USING (device_id) GROUP BY 1 ORDER BY 2 DESC, 1
"""


@report
def monthly_active_listeners(t: Catalog) -> DataFrame:
    """Distinct active and paying listeners per calendar month, with plays per listener."""
    per_user = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy(year_month("listen_start_ts").alias("year_month"), "user_id")
        .agg(rows().alias("_n"), F.max(in_list_flag("subscription_tier", PAID_TIERS)).alias("_paid"))
    )
    agg = per_user.groupBy("year_month").agg(
        F.count("user_id").alias("active_users"),
        F.count_if(F.col("_paid") & F.col("user_id").isNotNull()).alias("paid_users"),
        F.sum("_n").cast("long").alias("sessions"),
    )
    return agg.withColumn("sessions_per_user", div(F.col("sessions"), F.col("active_users"))).orderBy("year_month")


MONTHLY_ACTIVE_LISTENERS_SQL = """
SELECT strftime(listen_start_ts, '%Y-%m') AS year_month, count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT CASE WHEN subscription_tier IN ('Premium', 'Family', 'Student') THEN user_id END)::BIGINT AS paid_users,
       count(*)::BIGINT AS sessions, count(*)::DOUBLE / count(DISTINCT user_id) AS sessions_per_user
FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""
