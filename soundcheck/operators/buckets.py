"""Quantile buckets and equal-width histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quantile_bucket(df: DataFrame, col: str, labels: Sequence[str], strict: bool = False,
                    label: str = "bucket", order: str = "sort_order") -> DataFrame:
    """Bucket rows by exact, linearly interpolated quantile edges of ``col``.

    With q = len(labels), edges are the 0, 1/q, ..., 1 quantiles.  Buckets are
    right-closed and the minimum falls in the first: ``[e0,e1], (e1,e2], ...``.  With
    repeated edges a value takes the lowest matching bucket; ``strict=True`` raises
    instead.  The edges are one exact ``percentile`` aggregate, evaluated once as a
    scalar subquery; its memory is one counter per distinct value, cheap for counts but
    costly for continuous measures.
    """
    q = len(labels)
    probs = [i / q for i in range(q + 1)]
    edges = df.agg(F.percentile(F.col(col).cast("double"), probs)).scalar()
    x = F.col(col).cast("double")
    idx = None
    for i in range(1, q + 1):
        cond = x <= edges[i]
        idx = F.when(cond, F.lit(i)) if idx is None else idx.when(cond, F.lit(i))
    if strict:
        repeated = F.exists(F.sequence(F.lit(1), F.lit(q)), lambda i: edges[i] == edges[i - 1])
        idx = F.when(repeated, F.raise_error(F.lit("quantile bucket edges are not unique"))).otherwise(idx)
    names = F.array(*[F.lit(v) for v in labels])
    return df.withColumn(order, idx.cast("int")).withColumn(label, F.element_at(names, F.col(order)))


def histogram_bin(x, lo, hi, bins: int):
    """Bin number 1..bins of ``x`` over ``[lo, hi]`` in equal widths; ``hi`` goes to the last bin."""
    w = (hi - lo) / F.lit(float(bins))
    b = F.floor((x - lo) / w) + F.lit(1)
    return F.when(hi == lo, F.lit(1)).otherwise(F.least(b, F.lit(bins))).cast("int")


def histogram(df: DataFrame, col: str, bins: int = 40, by: Sequence[str] = (),
              lo=None, hi=None, count: str = "sessions") -> DataFrame:
    """Counts per equal-width bin of ``col`` (and per ``by`` keys), non-empty bins only.

    ``lo``/``hi`` default to the minimum and maximum of ``col`` over all of ``df``
    (one scalar subquery).  Bin b holds ``[lo + (b-1)w, lo + bw)``, the last bin also
    holds ``hi``; when ``lo = hi`` every value is in bin 1.
    """
    valued = df.where(F.col(col).isNotNull())
    if lo is None or hi is None:
        lo = valued.agg(F.min(F.col(col).cast("double"))).scalar()
        hi = valued.agg(F.max(F.col(col).cast("double"))).scalar()
    x = F.col(col).cast("double")
    binned = valued.withColumn("bin", histogram_bin(x, lo, hi, bins))
    counted = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias(count))
    w = (hi - lo) / F.lit(float(bins))
    return counted.select(
        *by,
        "bin",
        (lo + (F.col("bin") - 1).cast("double") * w).alias("bin_start"),
        (lo + F.col("bin").cast("double") * w).alias("bin_end"),
        count,
    )
