"""Monthly snapshots and forecasts on rows worked out by hand.  All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from soundcheck.jobs.plays import listener_month_snapshot_build
from soundcheck.plans.forecast import market_play_forecast
from soundcheck.plans.snapshots import listener_month_snapshot
from tests.builders import catalog


def at(month, day=10, year=2024):
    return dt.datetime(year, month, day, 12)


def test_snapshot_fills_silent_months_and_counts_copies_once(spark):
    cent = Decimal("0.010000")
    play = dict(session_id="a", listen_start_ts=at(2), estimated_revenue_usd=cent)
    plays = [
        play, play, {**play, "estimated_revenue_usd": 2 * cent}, dict(session_id="b", listen_start_ts=at(2), estimated_revenue_usd=None),
        dict(session_id="no start", listen_start_ts=None), dict(session_id="c", user_id=2, listen_start_ts=at(5)),
    ]
    events = [
        dict(event_id="1", event_ts=at(1), event_type="signup", to_tier="Premium"),
        dict(event_id="2", event_ts=at(4), event_type="CHURN"), dict(event_id="3", event_ts=at(6), event_type="signup", to_tier="Family"),
        dict(event_id="4", user_id=None, event_ts=at(1)), dict(event_id="5", user_id=3, event_ts=at(6)),
    ]
    rows = listener_month_snapshot(catalog(spark, plays=plays, events=events)).orderBy("user_id", "year_month").collect()
    none = Decimal(0)
    assert [tuple(r) for r in rows] == [
        (1, "2024-01", "Premium", False, 0, 0, none, None),
        (1, "2024-02", "Premium", False, 2, 1, 3 * cent, 0),
        (1, "2024-03", "Premium", False, 0, 0, none, 1),
        (1, "2024-04", "Free", True, 0, 0, none, 2),
        (1, "2024-05", "Free", False, 0, 0, none, 3),
        (2, "2024-05", None, False, 1, 1, Decimal("0.001000"), 0),
    ]


def test_rerun_replaces_months(spark, small_dir, tmp_path):
    first = listener_month_snapshot_build(spark, small_dir, str(tmp_path)).collect()
    again = listener_month_snapshot_build(spark, small_dir, str(tmp_path), since="2024-06").collect()
    assert sorted(first, key=str) == sorted(again, key=str)


def test_forecast_follows_season_and_growth_and_no_later_play(spark):
    def month(year, number, plays, market="US"):
        return [dict(session_id=f"{market}{year}-{number}-{i}", country_code=market, listen_start_ts=at(number, year=year)) for i in range(plays)]

    history = month(2023, 8, 10) + month(2023, 11, 20) + month(2024, 8, 15) + month(2024, 8, 5, "SE") + month(2024, 8, 3, "??")
    countries = [("US", "United States", "", ""), ("SE", "Sweden", "", ""), ("NO", "Norway", "", "")]
    expected = {("US", 11): 30.0, ("SE", 11): 10.0, ("US", 10): 5.0, ("SE", 10): pytest.approx(5 / 3)}
    for later in ([], month(2024, 11, 7)):
        rows = market_play_forecast(catalog(spark, plays=history + later, countries=countries)).collect()
        assert len(rows) == 9
        assert {(r.country_code, r.month_start.month): r.forecast_plays for r in rows}.items() >= expected.items()
        assert sum(r.plays for r in rows) == len(later)


@pytest.mark.parametrize("report", [listener_month_snapshot, market_play_forecast])
def test_empty_tables_give_no_rows(spark, report):
    assert report(catalog(spark)).collect() == []


def test_forecast_is_close_to_the_plays_that_came(spark):
    from tests.conftest import data_dir

    rows = market_play_forecast(spark, data_dir("sf0.1")).collect()
    assert sum(abs(r.forecast_plays - r.plays) for r in rows) < 0.15 * sum(r.plays for r in rows)
