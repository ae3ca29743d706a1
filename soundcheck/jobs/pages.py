"""Page refreshes: each writes the tables of one dashboard page and returns its headline table.

All reports of a page are planned from one catalog; each table is written with
overwrite under ``<output>/<page>/<table>``.  Pages whose reports add up the same plays total
them once, by all columns needed, and take the reports from these totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from soundcheck.jobs.output import output_root, write_table
from soundcheck.plans import churn, content, fraud, geography, listening, overview, revenue, segments
from soundcheck.plans.base import total_plays
from soundcheck.sources.catalog import Catalog


def _refresh(spark: SparkSession, root: str, out: str | None, page: str,
             tables: dict[str, Callable[[Catalog], DataFrame]], headline: str, totals_by: Sequence[str] = ()) -> DataFrame:
    t = Catalog.load(spark, root)
    dest = f"{output_root(spark, root, out)}/{page}"
    if totals_by:
        t = t.with_play_totals(write_table(total_plays(t, totals_by), dest, "play_totals"))
    written = {name: write_table(build(t), dest, name) for name, build in tables.items()}
    return written[headline]


def executive_summary_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write dataset counts, headline figures and yearly totals; return the headline figures."""
    return _refresh(spark, root, out, "executive", {
        "dataset_counts": overview.dataset_counts,
        "executive_kpis": overview.executive_kpis,
        "yearly_totals": overview.yearly_totals,
    }, "executive_kpis")


def revenue_mrr_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write MRR figures, monthly MRR by event type, tier ARPU and revenue by market; return the MRR figures."""
    return _refresh(spark, root, out, "revenue", {
        "mrr_kpis": revenue.mrr_kpis,
        "monthly_mrr_by_event": revenue.monthly_mrr_by_event,
        "tier_revenue_arpu": revenue.tier_revenue_arpu,
        "revenue_by_country": revenue.revenue_by_country,
    }, "mrr_kpis", totals_by=["subscription_tier", "country_code"])


def listening_behaviour_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write engagement figures, monthly plays, seasonality, tier engagement, weekdays and
    devices; return the engagement figures."""
    return _refresh(spark, root, out, "listening", {
        "listening_kpis": listening.listening_kpis,
        "monthly_sessions": listening.monthly_sessions,
        "seasonality": listening.seasonality,
        "tier_engagement": listening.tier_engagement,
        "weekday_sessions": listening.weekday_sessions,
        "device_profile": listening.device_profile,
    }, "listening_kpis", totals_by=["listen_start_ts", "subscription_tier", "session_weekday"])


def user_segments_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the tier distribution, age-group profile, tier statistics and conversion by
    usage quartile; return the tier distribution."""
    return _refresh(spark, root, out, "segments", {
        "tier_distribution": segments.tier_distribution,
        "age_group_profile": segments.age_group_profile,
        "tier_stats": listening.tier_stats,
        "conversion_by_quartile": segments.conversion_by_quartile,
    }, "tier_distribution", totals_by=["user_id", "subscription_tier"])


def geographic_analysis_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write market statistics, tier mix by market and the market-by-genre over-index;
    return the market statistics."""
    return _refresh(spark, root, out, "geography", {
        "country_stats": geography.country_stats,
        "tier_mix_by_country": geography.tier_mix_by_country,
        "country_genre_over_index": geography.country_genre_over_index,
    }, "country_stats", totals_by=["country_code", "genre_id", "subscription_tier"])


def content_catalogue_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write genre revenue, the recommender comparison and top artists; return genre revenue."""
    return _refresh(spark, root, out, "content", {
        "genre_revenue": content.genre_revenue,
        "algorithmic_comparison": content.algorithmic_comparison,
        "top_artists": content.top_artists,
    }, "genre_revenue", totals_by=["genre_id", "track_id", "artist_id"])


def fraud_risk_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the fraud figures, monthly plays by cohort, the listen-length histogram and
    plays by tier and cohort; return the fraud figures."""
    return _refresh(spark, root, out, "fraud", {
        "fraud_kpis": fraud.fraud_kpis,
        "fraud_monthly": fraud.fraud_monthly,
        "listen_duration_histogram": fraud.listen_duration_histogram,
        "fraud_by_tier": fraud.fraud_by_tier,
    }, "fraud_kpis", totals_by=["user_id", "listen_start_ts", "subscription_tier"])


def churn_prediction_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write churns by tier left, pre-churn engagement windows and churns per month of 2024;
    return churns by tier."""
    return _refresh(spark, root, out, "churn", {
        "churn_by_tier": churn.churn_by_tier,
        "pre_churn_engagement": churn.pre_churn_engagement,
        "churn_by_month": churn.churn_by_month,
    }, "churn_by_tier")
