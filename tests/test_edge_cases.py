"""Edge cases worked out by hand from the report definitions (inputs are made up)."""

import datetime as dt
from decimal import Decimal

import pytest

from soundcheck.plans import alerts, churn, fraud, geography, listening, overview, revenue, segments
from soundcheck.operators.buckets import histogram, quantile_bucket
from soundcheck.plans.quality import column_profile
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import SCHEMAS
from tests.builders import catalog

D = dt.datetime


def test_over_index_zero_cells(spark):
    plays = [dict(country_code="A", genre_id=1)] * 3 + [dict(country_code="A", genre_id=2)] + [
        dict(country_code="B", genre_id=1)
    ] * 4
    t = catalog(spark, plays=plays, countries=[("A", "A", "r", "c"), ("B", "B", "r", "c")],
                genres=[(1, "x"), (2, "y")])
    got = {(r.country_name, r.genre_name): r.over_index for r in geography.country_genre_over_index(t).collect()}
    assert got == {("A", "x"): 0.86, ("A", "y"): 2.0, ("B", "x"): 1.14, ("B", "y"): 0.0}


def test_pre_churn_windows(spark):
    churn_at = D(2024, 6, 1, 12)
    gaps = [dt.timedelta(hours=-2), dt.timedelta(hours=2), dt.timedelta(hours=24),
            dt.timedelta(days=14, hours=23), dt.timedelta(days=15), dt.timedelta(days=90, hours=23),
            dt.timedelta(days=91)]
    plays = [dict(listen_start_ts=churn_at - g) for g in gaps]
    t = catalog(spark, plays=plays, events=[dict(event_ts=churn_at)])
    got = {r.churn_window: r.sessions for r in churn.pre_churn_engagement(t).collect()}
    assert got == {"0-14d": 2, "15-30d": 1, "61-90d": 1}


def test_play_counts_once_per_churn(spark):
    play = D(2024, 1, 1)
    t = catalog(spark, plays=[dict(listen_start_ts=play)],
                events=[dict(event_ts=play + dt.timedelta(days=10)), dict(event_ts=play + dt.timedelta(days=40))])
    got = {r.churn_window: r.sessions for r in churn.pre_churn_engagement(t).collect()}
    assert got == {"0-14d": 1, "31-45d": 1}


def test_quartiles_with_ties(spark):
    counts = [1, 2, 2, 2, 3, 5, 8, 13]
    plays = [dict(user_id=u) for u, n in enumerate(counts) for _ in range(n)]
    t = catalog(spark, plays=plays)
    got = {r.quartile: r.users for r in segments.conversion_by_quartile(t).collect()}
    assert got == {"Q1 Low": 4, "Q3 Mid-High": 2, "Q4 Heavy": 2}


def test_quantile_bucket_strict_raises(spark):
    df = spark.createDataFrame([(v,) for v in [1, 1, 1, 1, 9]], "n int")
    got = {r.bucket: r.c for r in quantile_bucket(df, "n", ["Q1", "Q2", "Q3", "Q4"]).groupBy("bucket").count()
           .withColumnRenamed("count", "c").collect()}
    assert got == {"Q1": 4, "Q4": 1}
    with pytest.raises(Exception):
        quantile_bucket(df, "n", ["Q1", "Q2", "Q3", "Q4"], strict=True).collect()


def test_upgraded_counted_once(spark):
    t = catalog(spark, plays=[dict(user_id=7)],
                events=[dict(user_id=7, event_type="upgrade", from_tier="Free")] * 2)
    row = segments.conversion_by_quartile(t).first()
    assert (row.users, row.upgraded) == (1, 1)


def test_arpu_needs_tier_on_both_sides(spark):
    t = catalog(spark,
                plays=[dict(subscription_tier="Premium", estimated_revenue_usd=Decimal(3)),
                       dict(subscription_tier="Premium", estimated_revenue_usd=Decimal(1))],
                users=[dict(user_id=1, subscription_tier="Premium"), dict(user_id=2, subscription_tier="Free")])
    rows = revenue.tier_revenue_arpu(t).collect()
    assert [(r.tier, r.arpu, r.revenue_share) for r in rows] == [("Premium", 4.0, 1.0)]


def test_unknown_device_counts_in_totals_only(spark):
    t = catalog(spark, plays=[dict(device_id=1), dict(device_id=1), dict(device_id=99)],
                devices=[(1, "phone", "os")])
    assert listening.listening_kpis(t).first().sessions == 3
    assert listening.device_profile(t).first().sessions == 2


def test_fraud_cohorts(spark):
    t = catalog(spark, plays=[dict(user_id=1), dict(user_id=2), dict(user_id=3)],
                users=[dict(user_id=1, is_fraud_cluster=True), dict(user_id=2, is_fraud_cluster=None)])
    row = fraud.fraud_kpis(t).first()
    assert (row.fraud_users, row.fraud_sessions, row.session_share) == (1, 1, 1 / 3)
    legit = fraud.legitimate_sessions(t).count()
    assert legit == 2 and fraud.fraud_sessions(t).count() == 1


def test_seasonality(spark):
    t = catalog(spark, plays=[dict(listen_start_ts=D(2021, 1, 5)), dict(listen_start_ts=D(2022, 1, 5)),
                              dict(listen_start_ts=D(2022, 1, 6)), dict(listen_start_ts=D(2022, 3, 1))])
    got = [(r.month_abbr, r.sessions, r.pct_vs_avg) for r in listening.seasonality(t).collect()]
    assert got == [("Jan", 3, 50.0), ("Mar", 1, -50.0)]


def test_weekdays_always_seven(spark):
    t = catalog(spark, plays=[dict(session_weekday="Monday"), dict(session_weekday="monday")])
    rows = listening.weekday_sessions(t).collect()
    assert [r.weekday for r in rows][0] == "Monday" and len(rows) == 7
    assert rows[0].sessions == 1 and all(r.sessions is None for r in rows[1:])
    assert [r.is_weekend for r in rows] == [False] * 5 + [True] * 2


def test_last_24_months(spark):
    months = [D(2021 + (2 * i) // 12, 1 + (2 * i) % 12, 1) for i in range(25)]
    t = catalog(spark, events=[dict(event_ts=m, event_type="upgrade", mrr_change_usd=Decimal(1)) for m in months])
    rows = revenue.monthly_mrr_by_event(t).collect()
    assert len(rows) == 24 and rows[0].year_month == "2021-03"
    assert all(r.upgrade == 1.0 and r.churn == 0.0 and r.signup == 0.0 for r in rows)


def test_empty_churns_and_premium(spark):
    t = catalog(spark, plays=[dict()], users=[dict(subscription_tier="Free")])
    row = overview.executive_kpis(t).first()
    assert (row.churn_mrr_lost, row.churn_rate, row.premium_arpu) == (0.0, 0.0, None)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (40.0,)], "x double")
    assert sorted(r.bin for r in histogram(df, "x").collect()) == [1, 40]
    same = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [(r.bin, r.sessions) for r in histogram(same, "x").collect()] == [(1, 2)]


def _weeks(spark, counts, skips=None):
    start = D(2024, 1, 1, 10)  # a Monday
    plays = []
    for w, n in enumerate(counts):
        for i in range(n):
            skipped = skips is not None and i < skips[w]
            plays.append(dict(listen_start_ts=start + dt.timedelta(weeks=w, minutes=i), skipped=skipped))
    # a play of another user on the last listed Sunday makes that week the last complete one
    plays.append(dict(user_id=2, listen_start_ts=start + dt.timedelta(weeks=len(counts) - 1, days=6)))
    return catalog(spark, plays=plays)


@pytest.mark.parametrize("counts,alert", [([100, 70, 49], True), ([100, 71, 49], False),
                                          ([10, 5, 0], True), ([10, 0, 0], False)])
def test_session_drop_thresholds(spark, counts, alert):
    rows = alerts.session_drop_alerts(_weeks(spark, counts)).where("user_id = 1").collect()
    assert bool(rows) == alert


@pytest.mark.parametrize("counts,warn", [([10, 7], False), ([10, 6], True)])
def test_weekly_churn_warning_thresholds(spark, counts, warn):
    rows = alerts.weekly_churn_warnings(_weeks(spark, counts)).where("user_id = 1").collect()
    assert bool(rows) == warn


@pytest.mark.parametrize("plays,skips,alert", [(4, 1, False), (7, 2, True)])
def test_skip_spike_thresholds(spark, plays, skips, alert):
    day = D(2024, 3, 1, 8)
    rows = [dict(listen_start_ts=day + dt.timedelta(minutes=i), skipped=i < skips) for i in range(plays)]
    assert bool(alerts.skip_spike_alerts(catalog(spark, plays=rows)).collect()) == alert


def test_free_stagnation_threshold(spark):
    first = D(2024, 1, 1)
    plays = [dict(user_id=1, listen_start_ts=first + dt.timedelta(hours=i)) for i in range(49)]
    plays += [dict(user_id=2, listen_start_ts=first + dt.timedelta(hours=i)) for i in range(50)]
    plays.append(dict(user_id=3, listen_start_ts=D(2024, 12, 31)))
    t = catalog(spark, plays=plays, users=[dict(user_id=1), dict(user_id=2), dict(user_id=3)])
    assert [r.user_id for r in alerts.free_stagnation_alerts(t).collect()] == [2]


def test_profile_of_odd_values(spark):
    plays = [dict(session_id=" a", listen_seconds=0.0), dict(session_id=" a", listen_seconds=-0.0), dict(session_id="A", listen_seconds=float("nan")),
             dict(session_id="", listen_seconds=float("nan")), dict(session_id="b", listen_seconds=None, listen_start_ts=None)]
    plays = [{**p, "country_code": None} for p in plays]
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    found = column_profile(Catalog.from_frames(spark, frames | {"listening_sessions": catalog(spark, plays=plays).sessions})).collect()
    assert len(found) == sum(len(schema) for schema in SCHEMAS.values())
    figures = {(r.table_name, r.column_name): tuple(r)[2:7] for r in found}  # rows, nulls, distinct, most frequent, untidy
    assert figures["listening_sessions", "session_id"] == (5, 0, 4, 2, 3)
    assert figures["listening_sessions", "listen_seconds"] == (5, 1, 2, 2, 0)
    assert figures["listening_sessions", "listen_start_ts"] == (5, 1, 1, 4, 0)
    assert figures["listening_sessions", "country_code"] == (5, 5, 0, 0, 0)
    assert figures["users", "registered_ts"] == (0, 0, 0, 0, 0)
