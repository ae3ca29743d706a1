"""Top-k, last-n and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a full, deterministic sort key)."""
    return df.orderBy(*order).limit(k)


def last_n(df: DataFrame, key: str, n: int) -> DataFrame:
    """The ``n`` rows with the largest ``key``, returned in ascending ``key`` order."""
    return df.orderBy(F.col(key).desc()).limit(n).orderBy(key)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank``.

    Spark inserts a partial per-group limit before the shuffle (for k up to its window
    group-limit threshold), so each group moves at most k rows per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
