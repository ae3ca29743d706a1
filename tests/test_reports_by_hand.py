"""Worked examples of reports, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from soundcheck.jobs.plays import repaired_plays
from soundcheck.operators import order_by_domain, sample_n
from soundcheck.plans import alerts, approx, fraud
from soundcheck.plans.concurrency import concurrent_play_violations
from soundcheck.plans.retention import listener_retention_cohorts
from soundcheck.plans.royalties import artist_royalty_statement
from soundcheck.sources.catalog import Catalog
from tests.builders import catalog
from tests.plan_metrics import counted

PLANS = [(1, "Free", Decimal("0"), 1, True, False), (2, "Family", Decimal("9"), 2, False, True)]


def at(clock: str, day: int = 1) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-01-{day:02d} {clock}")


def violations(spark, *plays):
    rows = [dict(session_id=i, listen_start_ts=start, listen_seconds=length, **more) for i, start, length, more in plays]
    return [tuple(r) for r in concurrent_play_violations(catalog(spark, plays=rows, plans=PLANS)).collect()]


def test_a_play_may_start_the_moment_another_ends(spark):
    first = ("a", at("10:00:00"), 60.0, {})
    assert violations(spark, first, ("b", at("10:01:00"), 60.0, {})) == []
    assert violations(spark, first, ("b", at("10:00:59"), 60.0, {})) == [(1, 1, 2, at("10:00:59"))]


def test_copies_and_versions_of_a_play_are_one_play(spark):
    assert violations(spark, ("a", at("10:00:00"), 60.0, {}), ("a", at("10:00:00"), 60.0, {}), ("a", at("10:00:30"), 90.0, {})) == []


def test_plays_over_midnight_meet_those_of_the_next_days(spark):
    long = ("a", at("23:00:00"), 90_000.0, {})
    assert violations(spark, long, ("b", at("00:30:00", 3), 5.0, {})) == []
    assert violations(spark, long, ("b", at("23:59:59", 2), 5.0, {})) == [(1, 1, 2, at("23:59:59", 2))]
    assert violations(spark, long, ("b", at("00:00:00", 2), 5.0, {"subscription_tier": "Family"})) == []


def test_plays_that_run_alone_are_left_out_early(spark):
    plays = [dict(user_id=u, listen_start_ts=at(f"{h:02d}:00:00", d), listen_seconds=600.0) for u in range(5) for h in range(20) for d in (1, 2)]
    plays += [dict(user_id=1, listen_start_ts=at("05:05:00"), listen_seconds=1.0)]
    found = concurrent_play_violations(catalog(spark, plays=plays, plans=PLANS))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, at("05:05:00"))]
    # Each play once for its day; then starts and ends only of the two that meet.
    assert counted(found, "Generate", "numOutputRows") <= len(plays) + 6


def test_a_plan_without_accounts_allows_no_play(spark):
    none = [(3, "Closed", Decimal("0"), 0, True, False)]
    plays = [dict(subscription_tier="Closed", listen_start_ts=at("10:00:00")), dict(user_id=2)]
    assert [tuple(r) for r in concurrent_play_violations(catalog(spark, plays=plays, plans=PLANS + none)).collect()] == [(1, 1, 1, at("10:00:00"))]


def test_retention_keeps_months_without_listeners(spark):
    months = [(1, 1), (1, 4), (2, 1), (2, 1), (3, 4)]
    plays = [dict(user_id=u, listen_start_ts=dt.datetime(2024, m, 5)) for u, m in months]
    got = [tuple(r) for r in listener_retention_cohorts(catalog(spark, plays=plays)).collect()]
    assert got == [("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 0, 0.0), ("2024-01", 2, 2, 0, 0.0), ("2024-01", 3, 2, 1, 0.5),
                   ("2024-04", 0, 1, 1, 1.0)]


def test_royalties_withhold_disputed_short_and_flagged_plays_once(spark):
    plays = [
        dict(session_id="ok", listen_seconds=30.0), dict(session_id="ok", listen_seconds=30.0),
        dict(session_id="short", listen_seconds=29.9), dict(session_id="flagged", user_id=2),
        dict(session_id="two", skipped=True), dict(session_id="two", skipped=False),
    ]
    t = catalog(spark, plays=plays, users=[dict(user_id=2, is_fraud_cluster=True)], artists=[(1, "A", "X", 2000, 1)])
    row = artist_royalty_statement(t).first()
    assert (row.payable_plays, row.payable_revenue, row.withheld_plays, row.withheld_revenue) == (1, Decimal("0.001"), 4, Decimal("0.004"))


def test_repairing_twice_changes_nothing_more(spark):
    plays = [dict(country_code=" us", session_weekday="monday", artist_id=None, genre_id=None, listen_seconds=43200.5),
             dict(country_code="ZZ", track_id=9, artist_id=None, listen_start_ts=None), dict(listen_seconds=200.0)]
    others = dict(tracks=[(1, 7, 8, "T", 200, None, None)], countries=[("US", "United States", "R", "C")])
    t = catalog(spark, plays=plays, **others)
    once = repaired_plays(t)
    assert sorted(r.repaired for r in once.collect()) == [False, False, True]
    fixed = once.where("repaired").first()
    assert (fixed.country_code, fixed.session_weekday, fixed.artist_id, fixed.genre_id, fixed.listen_seconds) == ("US", "Monday", 7, 8, None)
    again = repaired_plays(Catalog.from_frames(spark, {
        "listening_sessions": once, "tracks": t.tracks, "countries": t.countries,
    }))
    assert again.where("repaired").isEmpty()


def test_a_rise_in_skips_is_a_warning(spark):
    def week(monday: int, skips: int):
        return [dict(listen_start_ts=at("12:00:00", monday), skipped=i < skips) for i in range(20)]

    # 5 % more skips are no warning yet, 10 % are.
    warned = alerts.weekly_churn_warnings(catalog(spark, plays=week(1, 2) + week(8, 3) + week(15, 5) + week(21, 5))).collect()
    assert [(r.week_start, r.skip_rise, r.volume_drop) for r in warned] == [(dt.date(2024, 1, 15), True, False)]


def test_sampled_histogram_has_the_shape_of_all_plays(spark, mid_dir):
    sampled = fraud.listen_duration_distribution(spark, mid_dir, n=3000).collect()
    full = {(r.cohort, r.bin): r for r in fraud.listen_duration_histogram(spark, mid_dir).collect()}
    for cohort in ("Fraud", "Legitimate"):
        assert sum(r.sessions for r in sampled if r.cohort == cohort) == 3000
        total = sum(r.sessions for r in full.values() if r.cohort == cohort)
        for r in (r for r in sampled if r.cohort == cohort):
            assert abs(r.sessions / 3000 - full[cohort, r.bin].sessions / total) <= 0.03
            assert r.bin_start == full[cohort, r.bin].bin_start


def test_sample_has_the_size_asked_for(spark):
    df = spark.range(100)
    assert sample_n(df, 7, ["id"]).count() == 7 and sample_n(df, 200, ["id"]).count() == 100


def test_rows_are_sorted_by_their_place_in_a_list(spark):
    df = spark.createDataFrame([("b",), ("c",), ("a",)], "v string")
    assert [r.v for r in order_by_domain(df, "v", ["c", "a", "b"]).collect()] == ["c", "a", "b"]


def test_approximate_reports_stay_close_to_exact_ones(spark, mid_dir):
    plays = spark.read.parquet(f"{mid_dir}/listening_sessions.parquet")
    dated = plays.where("listen_start_ts IS NOT NULL").withColumn("m", F.date_format("listen_start_ts", "yyyy-MM"))

    exact = {r.m: r for r in dated.groupBy("m").agg(F.count_distinct("user_id").alias("users"), F.count("*").alias("n")).collect()}
    monthly = approx.approx_monthly_listeners(spark, mid_dir).collect()
    assert {r.year_month for r in monthly} == set(exact)
    assert all(r.sessions == exact[r.year_month].n and abs(r.listeners / exact[r.year_month].users - 1) < 0.05 for r in monthly)

    reach = {r.artist_id: r.n for r in plays.groupBy("artist_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert all(abs(r.listeners / reach[r.artist_id] - 1) < 0.05 for r in approx.approx_artist_reach(spark, mid_dir).collect())

    for r in approx.approx_listen_seconds_quantiles(spark, mid_dir).collect():
        tier = plays.where((F.col("subscription_tier") == r.tier) & F.col("listen_seconds").isNotNull())
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below = tier.where(F.col("listen_seconds") < value).count() / r.plays
            upto = tier.where(F.col("listen_seconds") <= value).count() / r.plays
            assert below - 0.001 <= q <= upto + 0.001

    top = approx.approx_top_tracks_monthly(spark, mid_dir).where("rank = 1").collect()
    most = dated.groupBy("m", "track_id").count().groupBy("m").agg(F.max("count").alias("n"))
    assert {r.year_month: r.plays_estimate for r in top} == {r.m: r.n for r in most.collect()}
