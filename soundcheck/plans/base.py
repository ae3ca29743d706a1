"""Shared pieces of the reports: the calling convention and the play measures."""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.sources.catalog import Catalog


def report(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a report take either a catalog or ``(spark, root)`` as its source."""

    @functools.wraps(fn)
    def wrapper(source: Catalog | SparkSession, root: str | None = None, **params) -> DataFrame:
        if isinstance(source, Catalog):
            if root is not None:
                raise TypeError("pass either a Catalog or (spark, root), not both")
            return fn(source, **params)
        if root is None:
            raise TypeError("a SparkSession source needs the root folder of the tables")
        return fn(Catalog.load(source, root), **params)

    return wrapper


def money(c: Column | str) -> Column:
    """Sum of a decimal amount as a double: exact decimal sum, 0 when there is nothing to sum."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(x), F.lit(0)).cast("double")


def div(a: Column, b: Column) -> Column:
    """Double division giving null on a zero or null divisor."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def rows() -> Column:
    return F.count(F.lit(1))


# The shared play measures, as aggregates over play rows.
def sessions() -> Column:
    return rows().alias("sessions")


def revenue() -> Column:
    return money("estimated_revenue_usd").alias("revenue")


def skip_rate() -> Column:
    return F.avg(F.col("skipped").cast("int")).alias("skip_rate")


def avg_listen() -> Column:
    return F.avg("listen_seconds").alias("avg_listen")


def discovery() -> Column:
    return F.avg(F.col("new_artist_discovered").cast("int")).alias("discovery")


MEASURES: dict[str, Callable[[], Column]] = {
    "sessions": sessions,
    "revenue": revenue,
    "skip_rate": skip_rate,
    "avg_listen": avg_listen,
    "discovery": discovery,
}


def measures(*names: str) -> list[Column]:
    """The named play measures as aggregate columns, in the order given."""
    return [MEASURES[n]() for n in names]


# Partial form of the same measures: sums and counts that can be re-aggregated after a
# join.  Reports that need a per-user attribute (fraud flag, age) first reduce plays to
# one row per user and key, so the join to users moves per-user partials, not plays.
def partial_measures() -> list[Column]:
    return [
        rows().alias("_n"),
        F.sum("estimated_revenue_usd").alias("_rev"),
        F.sum("listen_seconds").alias("_ls"),
        F.count("listen_seconds").alias("_ln"),
        F.sum(F.col("skipped").cast("int")).alias("_ss"),
        F.count("skipped").alias("_sn"),
        F.sum(F.col("new_artist_discovered").cast("int")).alias("_ds"),
        F.count("new_artist_discovered").alias("_dn"),
    ]


def measured_plays(t: Catalog) -> DataFrame:
    """Plays with the columns of :func:`partial_measures`, each play counting as one row.

    A catalog that holds play totals gives these instead: fewer rows, which stand for many plays
    each and have only the columns that they were totalled by.  Reports that add measures up with
    :func:`final_measures` or :func:`summed_measures` can be computed from either.
    """
    if t.play_totals is not None:
        return t.play_totals
    listened, skipped, found = F.col("listen_seconds"), F.col("skipped"), F.col("new_artist_discovered")
    return t.sessions.select(
        "*",
        F.lit(1).alias("_n"),
        F.col("estimated_revenue_usd").alias("_rev"),
        listened.alias("_ls"),
        listened.isNotNull().cast("int").alias("_ln"),
        skipped.cast("int").alias("_ss"),
        skipped.isNotNull().cast("int").alias("_sn"),
        found.cast("int").alias("_ds"),
        found.isNotNull().cast("int").alias("_dn"),
        listened.alias("_shortest"),
        listened.alias("_longest"),
    )


def summed_measures() -> list[Column]:
    """Partial measures of several rows of :func:`measured_plays`."""
    sums = [F.sum(c).alias(c) for c in ("_n", "_rev", "_ls", "_ln", "_ss", "_sn", "_ds", "_dn")]
    return [*sums, F.min("_shortest").alias("_shortest"), F.max("_longest").alias("_longest")]


def total_plays(t: Catalog, keys: Sequence[str]) -> DataFrame:
    """Totals of all plays by the named play columns; start times are cut to their month."""
    month = F.trunc("listen_start_ts", "month").cast("timestamp_ntz").alias("listen_start_ts")
    return measured_plays(t).groupBy(*[month if k == "listen_start_ts" else k for k in keys]).agg(*summed_measures())


FINAL_MEASURES: dict[str, Callable[[], Column]] = {
    "sessions": lambda: F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("sessions"),
    "revenue": lambda: money("_rev").alias("revenue"),
    "skip_rate": lambda: div(F.sum("_ss"), F.sum("_sn")).alias("skip_rate"),
    "avg_listen": lambda: div(F.sum("_ls"), F.sum("_ln")).alias("avg_listen"),
    "discovery": lambda: div(F.sum("_ds"), F.sum("_dn")).alias("discovery"),
}


def final_measures(*names: str) -> list[Column]:
    """Combine partial measures into the named play measures."""
    return [FINAL_MEASURES[n]() for n in names]


def fraud_user_ids(t: Catalog) -> DataFrame:
    """User ids flagged as a suspected fraud cluster (``is_fraud_cluster`` true)."""
    return t.users.where(F.col("is_fraud_cluster")).select("user_id")


def cohort_label(flag: Column) -> Column:
    """``Fraud`` for flagged plays, ``Legitimate`` otherwise."""
    return F.when(flag, F.lit("Fraud")).otherwise(F.lit("Legitimate"))
