"""Where each listener stands at every month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import year_month
from soundcheck.plans.base import report
from soundcheck.plans.churn import event_tier
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import REVENUE


def _month(ts: str) -> F.Column:
    return F.trunc(ts, "month").alias("month")


def _active_months(t: Catalog) -> DataFrame:
    """One row per listener and month with plays or subscription events.

    Copies of a play are put together first: its start days are bits of a number, and its differing
    revenues a short list.  So a busy listener's plays are counted where they are read and sent by
    play id, and only monthly figures meet per listener.
    """
    plays = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy("user_id", _month("listen_start_ts"), "session_id")
        .agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.dayofmonth("listen_start_ts") - 1)).alias("days"),
            F.collect_set("estimated_revenue_usd").alias("amounts"),
        )
        .select("user_id", "month", "days", F.aggregate(
            "amounts", F.lit(0).cast("decimal(28,6)"), lambda total, x: (total + x).cast("decimal(28,6)")).alias("revenue"))
    )
    last_month = t.sessions.agg(F.trunc(F.max("listen_start_ts"), "month")).scalar()
    events = t.events.where(F.col("user_id").isNotNull()).select(
        "user_id", _month("event_ts"), F.struct("event_ts", "event_id", event_tier().alias("tier")).alias("event"),
        (F.lower("event_type") == "churn").alias("churned"),
    )
    return (
        plays.unionByName(events, allowMissingColumns=True)
        .groupBy("user_id", "month")
        .agg(
            F.count("days").alias("plays"),
            F.coalesce(F.bit_count(F.bit_or("days")), F.lit(0)).cast("long").alias("active_days"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,6)").alias("revenue"),
            F.max("event").alias("event"),
            F.coalesce(F.bool_or("churned"), F.lit(False)).alias("churned"),
        )
        .withColumn("last_month", last_month)
        .where(F.col("month") <= F.col("last_month"))
    )


@report
def listener_month_snapshot(t: Catalog) -> DataFrame:
    """One row per listener and month, from the first play or subscription event to the month of the
    latest play of all: tier in force at the month's end, whether they churned, plays, days with plays,
    revenue, and months of silence.

    Months without activity follow from the active month before them, so they need no join.  Plays
    without a start and events without a user are left out; repeated rows change nothing.
    """
    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    played = F.when(F.col("plays") > 0, F.col("month"))
    spans = _active_months(t).select(
        "*",
        F.max("event").over(so_far)["tier"].alias("tier"),
        F.max(played).over(so_far).alias("last_played"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.col("last_month")).alias("until"),
    )
    months = F.explode(F.sequence("month", "until", F.make_ym_interval(F.lit(0), F.lit(1)))).alias("at")
    active = F.col("at") == F.col("month")
    return spans.select("*", months).select(
        "user_id",
        year_month("at").alias("year_month"),
        "tier",
        (active & F.col("churned")).alias("churned"),
        F.when(active, F.col("plays")).otherwise(0).alias("plays"),
        F.when(active, F.col("active_days")).otherwise(0).alias("active_days"),
        F.when(active, F.col("revenue")).otherwise(0).cast("decimal(28,6)").alias("revenue"),
        F.months_between("at", "last_played").cast("int").alias("silent_months"),
    )


LISTENER_MONTH_SNAPSHOT_SQL = f"""
WITH p AS (SELECT *, date_trunc('month', listen_start_ts)::DATE AS m FROM listening_sessions WHERE listen_start_ts IS NOT NULL),
e AS (SELECT *, date_trunc('month', event_ts)::DATE AS m FROM subscription_events WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(m) AS first_m FROM (SELECT user_id, m FROM p UNION ALL SELECT user_id, m FROM e) GROUP BY 1),
g AS (SELECT user_id, unnest(generate_series(first_m, (SELECT max(m) FROM p), INTERVAL 1 MONTH))::DATE AS m FROM f),
pm AS (SELECT user_id, m, count(DISTINCT session_id) AS plays, count(DISTINCT listen_start_ts::DATE) AS days FROM p GROUP BY 1, 2),
rm AS (SELECT user_id, m, sum(r) AS revenue
       FROM (SELECT DISTINCT user_id, m, session_id, estimated_revenue_usd::{REVENUE.simpleString()} AS r FROM p) GROUP BY 1, 2),
cm AS (SELECT DISTINCT user_id, m FROM e WHERE lower(event_type) = 'churn'),
em AS (SELECT user_id, m, event_ts, event_id, CASE WHEN lower(event_type) = 'churn' THEN 'Free' ELSE to_tier END AS tier
       FROM e QUALIFY row_number() OVER (PARTITION BY user_id, m ORDER BY event_ts DESC, event_id DESC) = 1),
tm AS (SELECT g.user_id, g.m, em.tier FROM g JOIN em ON em.user_id = g.user_id AND em.m <= g.m
       QUALIFY row_number() OVER (PARTITION BY g.user_id, g.m ORDER BY em.m DESC) = 1)
SELECT g.user_id, strftime(g.m, '%Y-%m') AS year_month, tm.tier, cm.m IS NOT NULL AS churned,
       coalesce(pm.plays, 0) AS plays, coalesce(pm.days, 0) AS active_days, coalesce(rm.revenue, 0) AS revenue,
       datediff('month', max(pm.m) OVER (PARTITION BY g.user_id ORDER BY g.m), g.m) AS silent_months
FROM g LEFT JOIN pm ON pm.user_id = g.user_id AND pm.m = g.m LEFT JOIN rm ON rm.user_id = g.user_id AND rm.m = g.m
LEFT JOIN cm ON cm.user_id = g.user_id AND cm.m = g.m LEFT JOIN tm ON tm.user_id = g.user_id AND tm.m = g.m
"""
