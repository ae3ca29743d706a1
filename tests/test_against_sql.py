"""Each report agrees with its DuckDB statement on the smallest sample tables and on the
copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from soundcheck.jobs import plays
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

REPORTS = {
    "overview": ["dataset_counts", "executive_kpis", "yearly_totals", "session_growth", "kpi_display_labels"],
    "revenue": ["mrr_kpis", "monthly_mrr_by_event", "tier_revenue_arpu", "revenue_by_country",
                "mrr_running_balance", "tier_migration_matrix"],
    "listening": ["listening_kpis", "monthly_sessions", "seasonality", "tier_engagement", "tier_stats",
                  "tier_measures_long", "weekday_sessions", "weekend_uplift", "device_profile",
                  "monthly_active_listeners"],
    "segments": ["age_group_profile", "genre_affinity_by_age", "tier_distribution", "conversion_by_quartile", "conversion_lift"],
    "geography": ["country_stats", "tier_mix_by_country", "country_genre_over_index", "top_affinities", "market_playlists",
                  "conversion_opportunity"],
    "content": ["genre_revenue", "genre_concentration", "algorithmic_comparison", "top_artists", "user_top_genre"],
    "fraud": ["fraud_kpis", "fraud_monthly", "fraud_by_tier", "fraud_behaviour_profile", "royalty_eligibility",
              "listen_duration_histogram"],
    "churn": ["churn_by_tier", "churn_by_month", "pre_churn_engagement", "pre_churn_change",
              "subscription_event_summary", "signup_cohort_churn", "user_tier_history"],
    "alerts": ["session_drop_alerts", "weekly_churn_warnings", "skip_spike_alerts", "free_stagnation_alerts",
               "churn_intervention_list"],
    "quality": ["orphan_key_report", "duplicate_session_report", "column_profile"],
    "snapshots": ["listener_month_snapshot"],
    "forecast": ["market_play_forecast"],
    "profiles": ["user_lifetime_summary"],
    "enriched": ["enriched_sessions"],
    "retention": ["listener_retention_cohorts"],
    "royalties": ["artist_royalty_statement"],
    "concurrency": ["concurrent_play_violations"],
    "subscriptions": ["tier_mismatch_plays", "subscription_survival"],
    "recommender": ["recommender_effect"],
    "audiences": ["artist_audience_overlap"],
    "value_labels": ["report_value_labels"],
}
CASES = [(m, n) for m, names in REPORTS.items() for n in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES)
def test_report_matches_sql(spark, scale, module, name):
    root = data_dir(scale)
    mod = importlib.import_module(f"soundcheck.plans.{module}")
    rows = getattr(mod, name)(spark, root).collect()
    assert_same(rows, duck(root, getattr(mod, f"{name.upper()}_SQL")))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["repaired_plays", "play_summary"])
def test_play_tables_match_sql(spark, scale, name):
    root = data_dir(scale)
    assert_same(getattr(plays, name)(spark, root).collect(), duck(root, getattr(plays, f"{name.upper()}_SQL")))
