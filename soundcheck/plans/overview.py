"""Overview figures: table sizes, headline KPIs, yearly totals and growth, display labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import year_month
from soundcheck.functions.labels import format_measure
from soundcheck.plans.base import div, measures, money, report, rows
from soundcheck.sources.catalog import Catalog


@report
def dataset_counts(t: Catalog) -> DataFrame:
    """Row counts of the play, user and subscription-event tables (repeated rows count)."""
    users = t.users.agg(rows()).scalar()
    events = t.events.agg(rows()).scalar()
    return t.sessions.agg(rows().alias("sessions")).select(
        "sessions", users.alias("users"), events.alias("events")
    )


DATASET_COUNTS_SQL = """
SELECT (SELECT count(*) FROM listening_sessions)::BIGINT AS sessions,
       (SELECT count(*) FROM users)::BIGINT AS users,
       (SELECT count(*) FROM subscription_events)::BIGINT AS events
"""


def _event_figures(t: Catalog) -> DataFrame:
    et = F.col("event_type")
    mrr = F.col("mrr_change_usd")
    return t.events.agg(
        money(mrr).alias("net_mrr"),
        money(F.when(et == "upgrade", mrr)).alias("upgrade_mrr"),
        F.abs(money(F.when(et == "churn", mrr))).alias("churn_mrr_lost"),
        F.abs(money(F.when(et == "downgrade", mrr))).alias("downgrade_mrr_lost"),
        F.count_distinct(F.when(et == "churn", F.col("user_id"))).alias("churned_users"),
    )


@report
def executive_kpis(t: Catalog) -> DataFrame:
    """Headline figures over the raw tables: revenue, MRR movements, skip rate, churn and Premium ARPU.

    One pass per table; the event and user figures are scalar subqueries that Spark
    merges into one aggregate per table.
    """
    ev = _event_figures(t)
    users = t.users.agg(
        rows().alias("n"),
        F.count_if(F.col("subscription_tier") == "Premium").alias("premium"),
    )
    n_users = users.select("n").scalar()
    premium_users = users.select("premium").scalar()
    churned = ev.select("churned_users").scalar()
    plays = t.sessions.agg(
        money("estimated_revenue_usd").alias("total_revenue"),
        F.avg(F.col("skipped").cast("int")).alias("skip_rate"),
        money(F.when(F.col("subscription_tier") == "Premium", F.col("estimated_revenue_usd"))).alias("_premium_rev"),
    )
    return plays.select(
        "total_revenue",
        ev.select("net_mrr").scalar().alias("net_mrr"),
        ev.select("upgrade_mrr").scalar().alias("upgrade_mrr"),
        ev.select("churn_mrr_lost").scalar().alias("churn_mrr_lost"),
        "skip_rate",
        churned.alias("churned_users"),
        div(churned, n_users).alias("churn_rate"),
        div(F.col("_premium_rev"), premium_users).alias("premium_arpu"),
    )


EXECUTIVE_KPIS_SQL = """
WITH p AS (
  SELECT coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS total_revenue,
         avg(skipped::INT) AS skip_rate,
         coalesce(sum(CASE WHEN subscription_tier = 'Premium' THEN estimated_revenue_usd END), 0)::DOUBLE AS prem_rev
  FROM listening_sessions),
e AS (
  SELECT coalesce(sum(mrr_change_usd), 0)::DOUBLE AS net_mrr,
         coalesce(sum(CASE WHEN event_type = 'upgrade' THEN mrr_change_usd END), 0)::DOUBLE AS upgrade_mrr,
         abs(coalesce(sum(CASE WHEN event_type = 'churn' THEN mrr_change_usd END), 0))::DOUBLE AS churn_mrr_lost,
         count(DISTINCT CASE WHEN event_type = 'churn' THEN user_id END)::BIGINT AS churned_users
  FROM subscription_events),
u AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE subscription_tier = 'Premium') AS prem FROM users)
SELECT total_revenue, net_mrr, upgrade_mrr, churn_mrr_lost, skip_rate, churned_users,
       CASE WHEN n = 0 THEN NULL ELSE churned_users::DOUBLE / n END AS churn_rate,
       CASE WHEN prem = 0 THEN NULL ELSE prem_rev / prem END AS premium_arpu
FROM p, e, u
"""


@report
def yearly_totals(t: Catalog) -> DataFrame:
    """Plays and play revenue per calendar year of play start."""
    return (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy(F.year("listen_start_ts").alias("year"))
        .agg(*measures("sessions", "revenue"))
        .orderBy("year")
    )


YEARLY_TOTALS_SQL = """
SELECT year(listen_start_ts)::INT AS year, count(*)::BIGINT AS sessions,
       coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue
FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""


@report
def session_growth(t: Catalog) -> DataFrame:
    """Yearly plays, growth on the previous calendar year and on the first year, and the peak month.

    Plays are reduced to monthly counts once; years, growth and the peak month all
    derive from those (at most 12 rows a year).
    """
    monthly = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy(year_month("listen_start_ts").alias("year_month"))
        .agg(rows().alias("sessions"))
        .withColumn("year", F.substring("year_month", 1, 4).cast("int"))
    )
    by_year = Window.partitionBy("year").orderBy(F.col("sessions").desc(), F.col("year_month"))
    peaks = (
        monthly.withColumn("_r", F.row_number().over(by_year))
        .where(F.col("_r") == 1)
        .select("year", F.col("year_month").alias("peak_month"), F.col("sessions").alias("peak_sessions"))
    )
    yearly = monthly.groupBy("year").agg(F.sum("sessions").cast("long").alias("sessions"))
    ordered = Window.orderBy("year")
    prev_year = F.lag("year").over(ordered)
    prev_sessions = F.lag("sessions").over(ordered)
    first_sessions = F.first("sessions").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    return (
        yearly.join(peaks, "year")
        .select(
            "year",
            "sessions",
            F.when(prev_year == F.col("year") - 1, (div(F.col("sessions"), prev_sessions) - 1) * 100).alias(
                "growth_prev_pct"
            ),
            div(F.col("sessions"), first_sessions).alias("growth_vs_first"),
            "peak_month",
            "peak_sessions",
        )
        .orderBy("year")
    )


SESSION_GROWTH_SQL = """
WITH m AS (
  SELECT strftime(listen_start_ts, '%Y-%m') AS year_month, year(listen_start_ts)::INT AS year, count(*) AS n
  FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1, 2),
y AS (SELECT year, sum(n)::BIGINT AS sessions FROM m GROUP BY year),
pk AS (SELECT year, year_month AS peak_month, n::BIGINT AS peak_sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY n DESC, year_month) AS r FROM m) WHERE r = 1)
SELECT y.year, y.sessions,
       CASE WHEN p.sessions IS NULL THEN NULL ELSE (y.sessions::DOUBLE / p.sessions - 1) * 100 END AS growth_prev_pct,
       y.sessions::DOUBLE / (SELECT sessions FROM y ORDER BY year LIMIT 1) AS growth_vs_first,
       pk.peak_month, pk.peak_sessions
FROM y LEFT JOIN y p ON p.year = y.year - 1 JOIN pk ON pk.year = y.year ORDER BY y.year
"""


@report
def kpi_display_labels(t: Catalog) -> DataFrame:
    """Headline figures as display text: currency, thousands, percent and seconds."""
    ev = _event_figures(t)
    n_users = t.users.agg(rows()).scalar()
    plays = t.sessions.agg(
        money("estimated_revenue_usd").alias("_rev"),
        F.avg(F.col("skipped").cast("int")).alias("_skip"),
        F.avg(F.col("new_artist_discovered").cast("int")).alias("_disc"),
        rows().alias("_n"),
        F.avg("listen_seconds").alias("_listen"),
    )
    return plays.select(
        format_measure("_rev", "currency").alias("revenue_label"),
        format_measure(ev.select("net_mrr").scalar(), "currency").alias("net_mrr_label"),
        format_measure(ev.select("churn_mrr_lost").scalar(), "currency").alias("churn_loss_label"),
        format_measure(div(ev.select("churned_users").scalar(), n_users), "percent").alias("churn_rate_label"),
        format_measure("_skip", "percent", 1).alias("skip_rate_label"),
        format_measure("_disc", "percent", 1).alias("discovery_label"),
        format_measure("_n", "thousands").alias("sessions_label"),
        format_measure("_listen", "seconds").alias("avg_listen_label"),
    )


KPI_DISPLAY_LABELS_SQL = """
WITH p AS (SELECT coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS rev, avg(skipped::INT) AS skip,
                  avg(new_artist_discovered::INT) AS disc, count(*) AS n, avg(listen_seconds) AS listen
           FROM listening_sessions),
e AS (SELECT coalesce(sum(mrr_change_usd), 0)::DOUBLE AS net,
             abs(coalesce(sum(CASE WHEN event_type = 'churn' THEN mrr_change_usd END), 0))::DOUBLE AS loss,
             count(DISTINCT CASE WHEN event_type = 'churn' THEN user_id END) AS churned FROM subscription_events),
u AS (SELECT count(*) AS n FROM users)
SELECT '$' || format('{:,.0f}', round_even(p.rev, 0)) AS revenue_label,
       '$' || format('{:,.0f}', round_even(e.net, 0)) AS net_mrr_label,
       '$' || format('{:,.0f}', round_even(e.loss, 0)) AS churn_loss_label,
       CASE WHEN u.n = 0 THEN NULL ELSE format('{:,.0f}', round_even(e.churned::DOUBLE / u.n * 100, 0)) || '%' END
         AS churn_rate_label,
       format('{:,.1f}', round_even(p.skip * 100 * 10, 0) / 10) || '%' AS skip_rate_label,
       format('{:,.1f}', round_even(p.disc * 100 * 10, 0) / 10) || '%' AS discovery_label,
       format('{:,d}', p.n) AS sessions_label,
       format('{:,.0f}', round_even(p.listen, 0)) || 's' AS avg_listen_label
FROM p, e, u
"""
