"""Subscription reports on rows worked out by hand.  All rows are made up for the tests."""

import datetime as dt

import pytest

from soundcheck.plans.subscriptions import subscription_survival, tier_mismatch_plays
from tests.builders import catalog

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 1, 12)


def test_survival_counts_those_who_have_not_left(spark):
    def signup(user, days=0):
        return dict(user_id=user, event_type="Signup", event_ts=START + days * DAY, from_tier=None, to_tier="Premium")

    def churn(user, days):
        return dict(user_id=user, event_type="CHURN", event_ts=START + days * DAY)

    # Durations 1 (left), 2 (still there at the last event) and 3 (left).
    events = [signup(1), churn(1, 1), signup(2, days=1), signup(3), churn(3, 3), churn(3, 3), dict(user_id=4, event_type="churn", event_ts=START)]
    found = [tuple(r) for r in subscription_survival(catalog(spark, events=events)).collect()]
    assert found == [("Premium", 1, 3, 1, pytest.approx(2 / 3)), ("Premium", 3, 1, 1, 0.0)]


def test_the_latest_event_at_a_play_gives_the_tier_in_force(spark):
    events = [
        dict(event_id="a", event_ts=START, event_type="upgrade", to_tier="Premium"),
        dict(event_id="b", event_ts=START, event_type="upgrade", to_tier="Family"),
        dict(event_id="b", event_ts=START, event_type="upgrade", to_tier="Family"),
        dict(event_id="c", event_ts=START + 5 * DAY, event_type="upgrade", to_tier=None),
        dict(event_id="d", event_ts=START + 9 * DAY, event_type="Churn", to_tier=None),
        dict(event_id="e", user_id=None, event_ts=START, event_type="upgrade", to_tier="Student"),
    ]
    plays = [
        dict(session_id="before", listen_start_ts=START - DAY, subscription_tier="Premium"),
        dict(session_id="at", listen_start_ts=START, subscription_tier="Premium"),
        dict(session_id="at", listen_start_ts=START, subscription_tier="Premium"),
        dict(session_id="right", listen_start_ts=START + DAY, subscription_tier="Family"),
        dict(session_id="unknown tier", listen_start_ts=START + 6 * DAY, subscription_tier="Family"),
        dict(session_id="left", listen_start_ts=START + 10 * DAY, subscription_tier="Family"),
        dict(session_id="no start", listen_start_ts=None), dict(session_id="no tier", listen_start_ts=START, subscription_tier=None),
    ]
    found = tier_mismatch_plays(catalog(spark, plays=plays, events=events)).collect()
    assert sorted((r.session_id, r.tier_in_force, r.event_id) for r in found) == [("at", "Family", "b"), ("left", "Free", "d")]
