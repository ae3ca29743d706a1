"""Content and catalogue: genre revenue and concentration, recommender comparison,
top artists and each listener's favourite genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import map_values
from soundcheck.operators.topk import top_k
from soundcheck.plans.base import div, final_measures, measured_plays, report, rows, summed_measures
from soundcheck.sources.catalog import Catalog


def genre_plays(t: Catalog) -> DataFrame:
    """Plays matched to a genre on the play's own genre id (orphans and nulls dropped)."""
    return measured_plays(t).join(t.genres.select("genre_id", "genre_name"), "genre_id", "inner")


@report
def genre_revenue(t: Catalog) -> DataFrame:
    """Plays, revenue and skip rate per genre, highest revenue first."""
    return (
        genre_plays(t).groupBy("genre_name")
        .agg(*final_measures("sessions", "revenue", "skip_rate"))
        .orderBy(F.col("revenue").desc(), "genre_name")
    )


GENRE_REVENUE_SQL = """
SELECT g.genre_name, count(*)::BIGINT AS sessions, coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue,
       avg(s.skipped::INT) AS skip_rate
FROM listening_sessions s JOIN genres g USING (genre_id) GROUP BY 1 ORDER BY 3 DESC, 1
"""


@report
def genre_concentration(t: Catalog) -> DataFrame:
    """Revenue share and cumulative revenue share of genres ranked by revenue."""
    g = genre_revenue(t).select("genre_name", "revenue")
    order = Window.orderBy(F.col("revenue").desc(), F.col("genre_name"))
    everything = Window.partitionBy()
    ranked = g.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "revenue_share", div(F.col("revenue"), F.sum("revenue").over(everything))
    )
    cumulative = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    return ranked.select(
        "rank", "genre_name", "revenue", "revenue_share",
        F.sum("revenue_share").over(cumulative).alias("cumulative_share"),
    ).orderBy("rank")


GENRE_CONCENTRATION_SQL = (
    "WITH g AS (" + GENRE_REVENUE_SQL + """),
r AS (SELECT (row_number() OVER (ORDER BY revenue DESC, genre_name))::INT AS rank, genre_name, revenue,
             revenue / sum(revenue) OVER () AS revenue_share FROM g)
SELECT rank, genre_name, revenue, revenue_share,
       sum(revenue_share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM r ORDER BY rank
"""
)


@report
def algorithmic_comparison(t: Catalog) -> DataFrame:
    """Plays of recommender-served tracks against other tracks: plays, skip rate, listen,
    revenue and discovery.

    Plays are reduced to partial measures per track before the join to the growing
    tracks table, so a heavily played track is combined map-side, not shuffled row by row.
    """
    per_track = measured_plays(t).groupBy("track_id").agg(*summed_measures())
    flags = t.tracks.select("track_id", "is_algorithmic_recommendation").where(
        F.col("is_algorithmic_recommendation").isNotNull()
    )
    agg = (
        per_track.join(flags, "track_id", "inner")
        .groupBy("is_algorithmic_recommendation")
        .agg(*final_measures("sessions", "skip_rate", "avg_listen", "revenue", "discovery"))
    )
    label = map_values("is_algorithmic_recommendation", {True: "Algorithmic", False: "Non-Algorithmic"})
    return agg.select(
        "is_algorithmic_recommendation", label.alias("label"),
        "sessions", "skip_rate", "avg_listen", "revenue", "discovery",
    ).orderBy("is_algorithmic_recommendation")


ALGORITHMIC_COMPARISON_SQL = """
SELECT t.is_algorithmic_recommendation,
       CASE WHEN t.is_algorithmic_recommendation THEN 'Algorithmic' ELSE 'Non-Algorithmic' END AS label,
       count(*)::BIGINT AS sessions, avg(s.skipped::INT) AS skip_rate, avg(s.listen_seconds) AS avg_listen,
       coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue, avg(s.new_artist_discovered::INT) AS discovery
FROM listening_sessions s JOIN tracks t USING (track_id)
WHERE t.is_algorithmic_recommendation IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""


@report
def top_artists(t: Catalog, k: int = 15) -> DataFrame:
    """The ``k`` artists with the most play revenue, grouped by artist name and home country.

    Ties are broken by name, then country, which fixes which rows make the cut.
    """
    agg = (
        measured_plays(t).join(t.artists.select("artist_id", "artist_name", "home_country"), "artist_id", "inner")
        .groupBy("artist_name", "home_country")
        .agg(*final_measures("sessions", "revenue", "skip_rate"))
    )
    return top_k(agg, [F.col("revenue").desc(), F.col("artist_name"), F.col("home_country")], k)


TOP_ARTISTS_SQL = """
SELECT a.artist_name, a.home_country, count(*)::BIGINT AS sessions,
       coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue, avg(s.skipped::INT) AS skip_rate
FROM listening_sessions s JOIN artists a USING (artist_id) GROUP BY 1, 2 ORDER BY 4 DESC, 1, 2 LIMIT 15
"""


@report
def user_top_genre(t: Catalog) -> DataFrame:
    """Each listener's favourite genre by plays (ties by name), its share of their matched
    plays and how many genres they play.  One aggregation per (user, genre), then one per
    user picking the top cell with a struct minimum, so no per-user window is needed."""
    cells = genre_plays(t).groupBy("user_id", "genre_name").agg(F.sum("_n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("genre_name").alias("g")))
    per_user = cells.groupBy("user_id").agg(
        best.alias("_best"), F.sum("n").alias("_total"), rows().alias("genres_played")
    )
    return per_user.select(
        "user_id",
        F.col("_best.g").alias("top_genre"),
        (-F.col("_best.neg_n")).alias("top_plays"),
        div(-F.col("_best.neg_n"), F.col("_total")).alias("share"),
        "genres_played",
    )


USER_TOP_GENRE_SQL = """
WITH c AS (SELECT s.user_id, g.genre_name, count(*) AS n FROM listening_sessions s JOIN genres g USING (genre_id)
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, genre_name) AS rk,
             sum(n) OVER (PARTITION BY user_id) AS total, count(*) OVER (PARTITION BY user_id) AS k FROM c)
SELECT user_id, genre_name AS top_genre, n::BIGINT AS top_plays, n::DOUBLE / total AS share, k::BIGINT AS genres_played
FROM r WHERE rk = 1
"""
