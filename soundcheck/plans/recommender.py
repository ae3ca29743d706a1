"""What the recommender changes, apart from where and for whom it plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.plans.base import report
from soundcheck.sources.catalog import Catalog

#: Reported measures and the play columns that they are means of.
EFFECT_MEASURES = {
    "skip_rate": "skipped",
    "avg_listen": "listen_seconds",
    "revenue_per_play": "estimated_revenue_usd",
    "discovery": "new_artist_discovered",
}
LIKE = ("genre_id", "country_code", "subscription_tier")


@report
def recommender_effect(t: Catalog) -> DataFrame:
    """Means over plays of recommended tracks, beside comparable plays of others, and the difference.

    Recommended tracks are played in other genres, markets and tiers than the rest, so plain means
    mix up these with the recommender.  Here plays are compared only within the same genre, market and
    tier, and each such group weighs as much as it has recommended plays.  Groups that lack either kind are left out.

    Plays are summed per track and group before they meet the tracks table.
    """
    values = {m: F.col(c).cast("int") if c in ("skipped", "new_artist_discovered") else F.col(c) for m, c in EFFECT_MEASURES.items()}
    per_track = t.sessions.groupBy("track_id", *LIKE).agg(
        *[F.sum(v).alias(f"{m}_sum") for m, v in values.items()], *[F.count(v).alias(f"{m}_n") for m, v in values.items()])
    kind = t.tracks.select("track_id", F.when(F.col("is_algorithmic_recommendation"), "served").otherwise("other").alias("kind")).where(F.col("is_algorithmic_recommendation").isNotNull())
    groups = per_track.join(kind, "track_id").groupBy(*LIKE).agg(*[
        F.sum(F.when(F.col("kind") == kind_of, F.col(f"{m}_{part}"))).cast("double").alias(f"{m}_{part}_{kind_of}")
        for m in values for part in ("sum", "n") for kind_of in ("served", "other")])
    totals = []
    for m in values:
        n, other = F.col(f"{m}_n_served"), F.col(f"{m}_n_other")
        comparable = (n > 0) & (other > 0)
        totals += [
            F.sum(F.when(comparable, n)).alias(f"{m}_plays"),
            F.sum(F.when(comparable, F.col(f"{m}_sum_served"))).alias(f"{m}_served"),
            F.sum(F.when(comparable, n * F.col(f"{m}_sum_other") / F.nullif(other, F.lit(0.0)))).alias(f"{m}_expected"),
        ]
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}_{x}").alias(x) for x in ("plays", "served", "expected")]) for m in values])
    served, expected = F.col("served") / F.col("plays"), F.col("expected") / F.col("plays")
    return groups.agg(*totals).select(F.inline(measures)).select(
        "measure", F.coalesce(F.col("plays").cast("long"), F.lit(0)).alias("plays"),
        served.alias("algorithmic"), expected.alias("comparable"), (served - expected).alias("effect"))


RECOMMENDER_EFFECT_SQL = """
WITH p AS (SELECT s.genre_id, s.country_code, s.subscription_tier, t.is_algorithmic_recommendation AS served, unnest([
               {'measure': 'skip_rate', 'value': s.skipped::INT::DOUBLE}, {'measure': 'avg_listen', 'value': s.listen_seconds},
               {'measure': 'revenue_per_play', 'value': s.estimated_revenue_usd::DOUBLE},
               {'measure': 'discovery', 'value': s.new_artist_discovered::INT::DOUBLE}]) AS m
           FROM listening_sessions s JOIN tracks t USING (track_id) WHERE t.is_algorithmic_recommendation IS NOT NULL),
g AS (SELECT m.measure, genre_id, country_code, subscription_tier, count(*) FILTER (WHERE served) AS n,
             avg(m.value) FILTER (WHERE served) AS a, avg(m.value) FILTER (WHERE NOT served) AS c
      FROM p WHERE m.value IS NOT NULL GROUP BY ALL),
e AS (SELECT measure, sum(n)::BIGINT AS plays, sum(n * a) / sum(n) AS algorithmic, sum(n * c) / sum(n) AS comparable
      FROM g WHERE a IS NOT NULL AND c IS NOT NULL GROUP BY 1)
SELECT measure, coalesce(plays, 0) AS plays, algorithmic, comparable, algorithmic - comparable AS effect
FROM (VALUES ('skip_rate'), ('avg_listen'), ('revenue_per_play'), ('discovery')) v(measure) LEFT JOIN e USING (measure)
"""
