"""Exact-size, reproducible sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_n(df: DataFrame, n: int, key: Sequence[str], seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows, uniformly at random without replacement.

    Rows are ranked by a seeded 64-bit hash of ``key`` (then by ``key`` itself) and the
    ``n`` smallest kept.  Spark plans this as a per-partition top-n followed by a merge of
    at most ``n`` rows per partition, so no task ever holds the whole input.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in key])
    return df.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")
