"""Approximate reports for cheap dashboard refreshes: distinct listeners from mergeable
HyperLogLog sketches, quantiles from a bounded-rank-error summary and monthly top tracks.

Sketch columns (``*_sketch``) are plain binary values: they can be stored per day and
merged later with ``hll_union_agg`` without re-reading the plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.functions.columns import year_month
from soundcheck.operators.topk import top_k_per_group
from soundcheck.plans.base import report, rows
from soundcheck.sources.catalog import Catalog

# log2 of the HLL register count: 2^14 registers give about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def daily_listener_sketches(t: Catalog) -> DataFrame:
    """One HLL sketch of distinct listeners per calendar day, with that day's plays."""
    return (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy(F.to_date("listen_start_ts").alias("day"))
        .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("listeners_sketch"), rows().alias("sessions"))
    )


@report
def approx_monthly_listeners(t: Catalog) -> DataFrame:
    """Approximate distinct listeners per month, merged from daily sketches, with exact plays."""
    daily = daily_listener_sketches(t)
    return (
        daily.groupBy(year_month("day").alias("year_month"))
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("listeners_sketch")).cast("double").alias("listeners"),
            F.sum("sessions").cast("long").alias("sessions"),
        )
        .orderBy("year_month")
    )


@report
def approx_artist_reach(t: Catalog) -> DataFrame:
    """Approximate distinct listeners per artist over the whole history, with exact plays."""
    per_artist = t.sessions.where(F.col("artist_id").isNotNull()).groupBy("artist_id").agg(
        rows().alias("plays"), F.hll_sketch_agg("user_id", HLL_LG_K).alias("_sk")
    )
    return per_artist.join(t.artists.select("artist_id", "artist_name"), "artist_id", "inner").select(
        "artist_id", "artist_name", "plays", F.hll_sketch_estimate("_sk").cast("double").alias("listeners")
    ).orderBy("artist_id")


@report
def approx_listen_seconds_quantiles(t: Catalog) -> DataFrame:
    """Approximate median, 90th and 99th percentile of listen length per play-time tier.

    Each value occurs in the tier's data; its rank is within 1/10,000 of the target.
    """
    q = F.percentile_approx("listen_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        t.sessions.where(F.col("listen_seconds").isNotNull() & F.col("subscription_tier").isNotNull())
        .groupBy(F.col("subscription_tier").alias("tier"))
        .agg(rows().alias("plays"), q.alias("_q"))
    )
    return agg.select(
        "tier", "plays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    ).orderBy("tier")


@report
def approx_top_tracks_monthly(t: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of each month (ties by track id).

    Counts per (month, track) are exact, combined map-side before the shuffle; the
    per-month ranking keeps at most ``k`` rows per month and input partition before the
    second shuffle, so a month never gathers all of its tracks in one task.
    """
    counts = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy(year_month("listen_start_ts").alias("year_month"), "track_id")
        .agg(rows().alias("plays_estimate"))
    )
    ranked = top_k_per_group(counts, ["year_month"], [F.col("plays_estimate").desc(), F.col("track_id")], k)
    return ranked.select(
        "year_month", F.col("rank").cast("int").alias("rank"), "track_id", "plays_estimate"
    ).orderBy("year_month", "rank")
