"""Joins: dimension lookups, membership marks, a day-bucketed time-band join and an as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import MICROS_PER_DAY


def lookup(fact: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], how: str = "left") -> DataFrame:
    """Many-to-one equi-join bringing ``cols`` of ``dim`` onto ``fact`` by ``on``.

    ``how='left'`` keeps every fact row (unmatched lookups are null); ``how='inner'``
    drops orphans.  Null keys never match.  Whether the dimension is broadcast is decided
    by its hint (fixed-size dimensions carry one) or by Spark's size estimate.
    """
    return fact.join(dim.select(on, *cols), on=on, how=how)


def mark_join(df: DataFrame, keys: DataFrame, on: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row's ``on`` value is in ``keys``; every row kept once.

    Null and unknown keys are marked false.  ``keys`` is de-duplicated first, so a
    repeated key never multiplies rows.
    """
    marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn("_mark", F.lit(True))
    return df.join(marks, on=on, how="left").withColumn(flag, F.coalesce(F.col("_mark"), F.lit(False))).drop("_mark")


def band_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_ts: str,
    right_ts: str,
    min_days: int,
    max_days: int,
) -> DataFrame:
    """Pairs of rows with equal ``on`` whose whole-day gap from ``left_ts`` to ``right_ts``
    (floored) lies in ``[min_days, max_days]``.

    Every qualifying pair is emitted (a left row pairs with each right row it precedes in
    range); pairs outside the band are never produced.  Each right row is expanded to the
    calendar days its band can touch and the join key is ``(on, day)``, so a listener with
    years of plays is compared only against the days near each event, and a hot key is
    spread over many shuffle partitions.  The band itself is an exact microsecond test.
    """
    lo = (max_days + 1) * MICROS_PER_DAY  # gap strictly below (max_days + 1) days
    hi = min_days * MICROS_PER_DAY  # gap at least min_days days
    r = right.withColumn(
        "_band_day",
        F.explode(
            F.sequence(
                F.to_date(F.col(right_ts) - F.make_dt_interval(days=F.lit(max_days + 1))),
                F.to_date(F.col(right_ts) - F.make_dt_interval(days=F.lit(min_days))),
            )
        ),
    )
    l_ = left.withColumn("_band_day", F.to_date(F.col(left_ts)))
    gap = F.timestamp_diff("MICROSECOND", l_[left_ts], r[right_ts])
    cond = (
        (l_[on] == r[on])
        & (l_["_band_day"] == r["_band_day"])
        & (gap >= F.lit(hi))
        & (gap < F.lit(lo))
    )
    return l_.join(r, cond, "inner").drop(l_["_band_day"]).drop(r["_band_day"]).drop(r[on])


def as_of_join(left: DataFrame, right: DataFrame, on: str, left_ts: str, right_ts: str, tie: str) -> DataFrame:
    """Each left row with the latest right row of the same ``on`` at or before it; others are dropped.

    Of right rows at the same time the one with the greatest ``tie`` counts.  Each right row holds until the
    next one, so a left row meets exactly one, and a key with very many left rows can be
    split over tasks.
    """
    following = Window.partitionBy(on).orderBy(right_ts, tie)
    held = right.where(F.col(on).isNotNull()).distinct().withColumn("_until", F.lead(right_ts).over(following))
    in_force = (left[on] == held[on]) & (left[left_ts] >= held[right_ts]) & (held["_until"].isNull() | (left[left_ts] < held["_until"]))
    return left.join(held, in_force).drop(held[on]).drop("_until")
