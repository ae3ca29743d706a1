"""Revenue and MRR: movement figures, monthly MRR by event type, tier ARPU, market revenue,
running MRR balance and the tier migration matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import round_even, year_month
from soundcheck.operators.reshape import pivot_sum
from soundcheck.operators.topk import last_n
from soundcheck.operators.windows import share_of_total
from soundcheck.plans.base import div, final_measures, measured_plays, money, report, rows
from soundcheck.plans.overview import _event_figures
from soundcheck.sources.catalog import Catalog

EVENT_TYPES = ("upgrade", "retention", "signup", "downgrade", "churn")


@report
def mrr_kpis(t: Catalog) -> DataFrame:
    """Net MRR and the MRR gained by upgrades and lost to churns and downgrades.

    Losses are the absolute value of a signed sum, not a sum of absolute values.
    """
    return _event_figures(t).select("net_mrr", "upgrade_mrr", "churn_mrr_lost", "downgrade_mrr_lost")


MRR_KPIS_SQL = """
SELECT coalesce(sum(mrr_change_usd), 0)::DOUBLE AS net_mrr,
       coalesce(sum(CASE WHEN event_type = 'upgrade' THEN mrr_change_usd END), 0)::DOUBLE AS upgrade_mrr,
       abs(coalesce(sum(CASE WHEN event_type = 'churn' THEN mrr_change_usd END), 0))::DOUBLE AS churn_mrr_lost,
       abs(coalesce(sum(CASE WHEN event_type = 'downgrade' THEN mrr_change_usd END), 0))::DOUBLE AS downgrade_mrr_lost
FROM subscription_events
"""


@report
def monthly_mrr_by_event(t: Catalog, months: int = 24) -> DataFrame:
    """Signed MRR change per month for each of the five event types, over the last
    ``months`` months that have any event; gaps are 0 and all five columns are present."""
    ev = t.events.where(F.col("event_ts").isNotNull()).withColumn("year_month", year_month("event_ts"))
    wide = pivot_sum(ev, "year_month", "event_type", "mrr_change_usd", EVENT_TYPES)
    wide = wide.select("year_month", *[F.col(c).cast("double").alias(c) for c in EVENT_TYPES])
    return last_n(wide, "year_month", months)


MONTHLY_MRR_BY_EVENT_SQL = """
SELECT * FROM (
  SELECT strftime(event_ts, '%Y-%m') AS year_month,
    coalesce(sum(CASE WHEN event_type = 'upgrade' THEN mrr_change_usd END), 0)::DOUBLE AS upgrade,
    coalesce(sum(CASE WHEN event_type = 'retention' THEN mrr_change_usd END), 0)::DOUBLE AS retention,
    coalesce(sum(CASE WHEN event_type = 'signup' THEN mrr_change_usd END), 0)::DOUBLE AS signup,
    coalesce(sum(CASE WHEN event_type = 'downgrade' THEN mrr_change_usd END), 0)::DOUBLE AS downgrade,
    coalesce(sum(CASE WHEN event_type = 'churn' THEN mrr_change_usd END), 0)::DOUBLE AS churn
  FROM subscription_events WHERE event_ts IS NOT NULL GROUP BY 1 ORDER BY 1 DESC LIMIT 24)
ORDER BY year_month
"""


@report
def tier_revenue_arpu(t: Catalog) -> DataFrame:
    """Play revenue per play-time tier over users per profile tier (ARPU to 2 places) and
    revenue shares; a tier must appear on both sides."""
    rev = (
        measured_plays(t).where(F.col("subscription_tier").isNotNull())
        .groupBy(F.col("subscription_tier").alias("tier"))
        .agg(*final_measures("revenue"))
    )
    users = (
        t.users.where(F.col("subscription_tier").isNotNull())
        .groupBy(F.col("subscription_tier").alias("tier"))
        .agg(rows().alias("users"))
    )
    joined = rev.join(users, "tier", "inner").withColumn(
        "arpu", round_even(div(F.col("revenue"), F.col("users")), 2)
    )
    return share_of_total(joined, "revenue", "revenue_share").select(
        "tier", "revenue", "users", "arpu", "revenue_share"
    ).orderBy("tier")


TIER_REVENUE_ARPU_SQL = """
WITH r AS (SELECT subscription_tier AS tier, coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue
           FROM listening_sessions WHERE subscription_tier IS NOT NULL GROUP BY 1),
u AS (SELECT subscription_tier AS tier, count(*)::BIGINT AS users FROM users
      WHERE subscription_tier IS NOT NULL GROUP BY 1)
SELECT r.tier, r.revenue, u.users, round_even(r.revenue / u.users * 100, 0) / 100 AS arpu,
       r.revenue / sum(r.revenue) OVER () AS revenue_share
FROM r JOIN u USING (tier) ORDER BY 1
"""


@report
def revenue_by_country(t: Catalog) -> DataFrame:
    """Play revenue per market (exact country-code match), smallest first."""
    return (
        measured_plays(t).join(t.countries.select("country_code", "country_name"), "country_code", "inner")
        .groupBy("country_name")
        .agg(*final_measures("revenue"))
        .orderBy("revenue", "country_name")
    )


REVENUE_BY_COUNTRY_SQL = """
SELECT c.country_name, coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue
FROM listening_sessions s JOIN countries c USING (country_code)
GROUP BY 1 ORDER BY 2, 1
"""


def distinct_events(t: Catalog) -> DataFrame:
    """Subscription events with replayed copies (same ``event_id``) counted once."""
    return t.events.dropDuplicates(["event_id"])


@report
def mrr_running_balance(t: Catalog) -> DataFrame:
    """Monthly net MRR change (replays counted once) and the running balance it builds."""
    monthly = (
        distinct_events(t)
        .where(F.col("event_ts").isNotNull())
        .groupBy(year_month("event_ts").alias("year_month"))
        .agg(rows().alias("events"), money("mrr_change_usd").alias("mrr_change"))
    )
    running = Window.orderBy("year_month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_mrr", F.sum("mrr_change").over(running)).select(
        "year_month", "events", "mrr_change", "running_mrr"
    ).orderBy("year_month")


MRR_RUNNING_BALANCE_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM subscription_events),
m AS (SELECT strftime(event_ts, '%Y-%m') AS year_month, count(DISTINCT event_id)::BIGINT AS events,
             coalesce(sum(mrr_change_usd), 0)::DOUBLE AS mrr_change
      FROM e WHERE event_ts IS NOT NULL GROUP BY 1)
SELECT year_month, events, mrr_change,
       sum(mrr_change) OVER (ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_mrr
FROM m ORDER BY 1
"""


@report
def tier_migration_matrix(t: Catalog) -> DataFrame:
    """Upgrades and downgrades per year and (from, to) tier pair: moves, users and MRR moved."""
    moves = distinct_events(t).where(
        F.col("event_type").isin("upgrade", "downgrade")
        & F.col("from_tier").isNotNull()
        & F.col("to_tier").isNotNull()
        & F.col("event_ts").isNotNull()
    )
    return (
        moves.groupBy(F.year("event_ts").alias("year"), "from_tier", "to_tier")
        .agg(
            rows().alias("moves"),
            F.count_distinct("user_id").alias("users"),
            money("mrr_change_usd").alias("mrr_change"),
        )
        .orderBy("year", "from_tier", "to_tier")
    )


TIER_MIGRATION_MATRIX_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM subscription_events)
SELECT year(event_ts)::INT AS year, from_tier, to_tier, count(DISTINCT event_id)::BIGINT AS moves,
       count(DISTINCT user_id)::BIGINT AS users, coalesce(sum(mrr_change_usd), 0)::DOUBLE AS mrr_change
FROM e WHERE event_type IN ('upgrade', 'downgrade') AND from_tier IS NOT NULL AND to_tier IS NOT NULL
  AND event_ts IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
