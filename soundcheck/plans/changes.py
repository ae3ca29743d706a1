"""Days on which a market's skip rate shifted for good."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.plans.base import report, rows
from soundcheck.sources.catalog import Catalog

#: Days on either side of a change, at least, and the score that it must exceed.
LEAST_DAYS = 28
LEAST_SCORE = 20.0


def best_split(skips: np.ndarray, plays: np.ndarray, least_days: int = LEAST_DAYS) -> tuple[float, int]:
    """The highest score of a split of successive days, and the first day after it (0 if there is none).

    The score is the squared difference of the sides' skip rates in units of its variance under one
    common rate.
    """
    at = np.arange(least_days, len(plays) - least_days + 1)
    rate = skips.sum() / max(1, plays.sum())
    if not len(at) or rate in (0.0, 1.0):
        return 0.0, 0
    before, skipped = np.cumsum(plays)[at - 1], np.cumsum(skips)[at - 1]
    after = plays.sum() - before
    difference = skipped / before - (skips.sum() - skipped) / after
    score = difference**2 / (rate * (1 - rate) * (1 / before + 1 / after))
    first = int(np.argmax(score))
    return float(score[first]), int(at[first])


def changes(skips: np.ndarray, plays: np.ndarray, least_days: int = LEAST_DAYS, least_score: float = LEAST_SCORE) -> dict[int, float]:
    """Days from which on the skip rate differs, with their scores; each side of a change is searched in turn."""
    found, runs = {}, [(0, len(plays))]
    while runs:
        first, stop = runs.pop()
        score, at = best_split(skips[first:stop], plays[first:stop], least_days)
        if score > least_score:
            found[first + at] = score
            runs += [(first, first + at), (first + at, stop)]
    return dict(sorted(found.items()))


def _finder(least_days: int, least_score: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def find(market: pd.DataFrame) -> pd.DataFrame:
        market = market.sort_values("day")
        skips, plays = market["skips"].to_numpy(), market["plays"].to_numpy()
        found = changes(skips, plays, least_days, least_score)
        cuts = [0, *found, len(plays)]
        rates = [skips[a:b].sum() / max(1, plays[a:b].sum()) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({
            "country_code": market["country_code"].iloc[0], "change_date": market["day"].to_numpy()[list(found)],
            "score": list(found.values()), "rate_before": rates[:-1], "rate_after": rates[1:],
        })

    return find


@report
def skip_rate_change_points(t: Catalog, least_days: int = LEAST_DAYS, least_score: float = LEAST_SCORE) -> DataFrame:
    """Lasting shifts of each market's skip rate: the day, its score, and the rates before and after it,
    each up to the neighbouring change.

    Plays are counted per market and day first; only these few rows are searched.
    """
    daily = (
        t.sessions.where(F.col("listen_start_ts").isNotNull() & F.col("skipped").isNotNull())
        .join(t.countries.select("country_code"), "country_code", "left_semi")
        .groupBy("country_code", F.to_date("listen_start_ts").alias("day"))
        .agg(rows().alias("plays"), F.count_if("skipped").alias("skips"))
    )
    found = daily.groupBy("country_code").applyInPandas(
        _finder(least_days, least_score), "country_code string, change_date date, score double, rate_before double, rate_after double")
    return found.orderBy("country_code", "change_date")
