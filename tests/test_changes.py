"""Shifts of the skip rate: planted ones are found, steady data has none.  All rows are made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from soundcheck.plans.changes import changes, skip_rate_change_points
from tests.builders import catalog


def plain_changes(skips, plays, first=0, stop=None):
    """The same search written out split by split."""
    stop = len(plays) if stop is None else stop
    s, n = skips[first:stop], plays[first:stop]
    rate, best = sum(s) / sum(n), (20.0, None)
    for at in range(28, len(n) - 28 + 1):
        n1, n2 = sum(n[:at]), sum(n[at:])
        if 0 < rate < 1:
            score = (sum(s[:at]) / n1 - sum(s[at:]) / n2) ** 2 / (rate * (1 - rate) * (1 / n1 + 1 / n2))
            best = (score, first + at) if score > best[0] else best
    if best[1] is None:
        return {}
    return {**plain_changes(skips, plays, first, best[1]), best[1]: best[0], **plain_changes(skips, plays, best[1], stop)}


@pytest.mark.parametrize("seed", range(6))
def test_changes_equal_a_plain_search(seed):
    rng = np.random.default_rng(seed)
    rates = np.repeat(rng.choice([0.2, 0.3, 0.5], 5), rng.integers(10, 70, 5))
    plays = rng.integers(1, 80, len(rates))
    skips = rng.binomial(plays, rates)
    found, want = changes(skips, plays), plain_changes(skips.tolist(), plays.tolist())
    assert list(found) == list(want) and list(found.values()) == pytest.approx(list(want.values()))


def test_a_planted_shift_is_found_and_steady_markets_have_none(spark):
    plays = []
    for day in range(120):
        for i in range(10):
            at = dt.datetime(2024, 1, 1, i) + dt.timedelta(days=day)
            plays.append(dict(country_code="US", listen_start_ts=at, skipped=i < (2 if day < 70 else 7)))
            plays.append(dict(country_code="DE", listen_start_ts=at, skipped=i < 3))
            plays.append(dict(country_code="us", listen_start_ts=at, skipped=day < 60))
    markets = [("US", "United States", "x", "y"), ("DE", "Germany", "x", "y"), ("FR", "France", "x", "y")]
    (row,) = skip_rate_change_points(catalog(spark, plays=plays, countries=markets)).collect()
    assert (row.country_code, row.change_date) == ("US", dt.date(2024, 3, 11)) and (row.rate_before, row.rate_after) == pytest.approx((0.2, 0.7))
    assert skip_rate_change_points(catalog(spark, countries=markets)).count() == 0
