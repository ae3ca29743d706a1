"""Markets: per-market statistics, tier mix, genre over-index, top affinities and
free-to-paid conversion opportunity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import round_even
from soundcheck.operators.reshape import dense_crosstab
from soundcheck.operators.topk import top_k_per_group
from soundcheck.operators.windows import over_index, share_within
from soundcheck.plans.base import div, final_measures, measured_plays, report, rows
from soundcheck.sources.catalog import Catalog


def market_plays(t: Catalog) -> DataFrame:
    """Plays matched to a market by exact country code (orphans and nulls dropped)."""
    return in_markets(t.sessions, t)


def in_markets(plays: DataFrame, t: Catalog) -> DataFrame:
    return plays.join(t.countries.select("country_code", "country_name"), "country_code", "inner")


@report
def country_stats(t: Catalog) -> DataFrame:
    """Plays, revenue and skip rate per market, busiest first."""
    return (
        in_markets(measured_plays(t), t).groupBy("country_name")
        .agg(*final_measures("sessions", "revenue", "skip_rate"))
        .orderBy(F.col("sessions").desc(), "country_name")
    )


COUNTRY_STATS_SQL = """
SELECT c.country_name, count(*)::BIGINT AS sessions, coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue,
       avg(s.skipped::INT) AS skip_rate
FROM listening_sessions s JOIN countries c USING (country_code) GROUP BY 1 ORDER BY 2 DESC, 1
"""


@report
def tier_mix_by_country(t: Catalog) -> DataFrame:
    """Share of each market's plays by play-time tier, with zero cells for absent pairs."""
    plays = in_markets(measured_plays(t), t).select("country_name", F.col("subscription_tier").alias("tier"), "_n")
    grid = dense_crosstab(plays, "country_name", "tier", weight="_n")
    return share_within(grid, "country_name", "sessions").orderBy("country_name", "tier")


TIER_MIX_BY_COUNTRY_SQL = """
WITH p AS (SELECT c.country_name, s.subscription_tier AS tier FROM listening_sessions s
           JOIN countries c USING (country_code) WHERE s.subscription_tier IS NOT NULL),
g AS (SELECT * FROM (SELECT DISTINCT country_name FROM p), (SELECT DISTINCT tier FROM p)),
n AS (SELECT country_name, tier, count(*) AS n FROM p GROUP BY 1, 2),
x AS (SELECT g.country_name, g.tier, coalesce(n.n, 0)::BIGINT AS sessions FROM g LEFT JOIN n USING (country_name, tier))
SELECT country_name, tier, sessions, sessions::DOUBLE / sum(sessions) OVER (PARTITION BY country_name) AS share
FROM x ORDER BY 1, 2
"""


@report
def country_genre_over_index(t: Catalog) -> DataFrame:
    """How much each genre over- or under-indexes in each market against its global share.

    Lift ``(cell / market total) / (genre total / grand total)`` to 2 places, over plays
    matched to both a market and a genre; empty cells are 0.0.
    """
    plays = in_markets(measured_plays(t), t).join(t.genres.select("genre_id", "genre_name"), "genre_id", "inner")
    grid = dense_crosstab(plays.select("country_name", "genre_name", "_n"), "country_name", "genre_name", weight="_n")
    lifted = over_index(grid, "country_name", "genre_name", "sessions")
    return lifted.select(
        "country_name", "genre_name", "sessions",
        F.coalesce(round_even("over_index", 2), F.lit(0.0)).alias("over_index"),
    ).orderBy("country_name", "genre_name")


COUNTRY_GENRE_OVER_INDEX_SQL = """
WITH p AS (SELECT c.country_name, g.genre_name FROM listening_sessions s
           JOIN countries c USING (country_code) JOIN genres g USING (genre_id)),
grid AS (SELECT * FROM (SELECT DISTINCT country_name FROM p), (SELECT DISTINCT genre_name FROM p)),
n AS (SELECT country_name, genre_name, count(*) AS n FROM p GROUP BY 1, 2),
x AS (SELECT grid.country_name, grid.genre_name, coalesce(n.n, 0)::BIGINT AS sessions
      FROM grid LEFT JOIN n USING (country_name, genre_name)),
y AS (SELECT *, sum(sessions) OVER (PARTITION BY country_name) AS rt, sum(sessions) OVER (PARTITION BY genre_name) AS ct,
             sum(sessions) OVER () AS gt FROM x)
SELECT country_name, genre_name, sessions,
       coalesce(round_even((sessions::DOUBLE / rt) / (ct::DOUBLE / gt) * 100, 0) / 100, 0.0) AS over_index
FROM y ORDER BY 1, 2
"""


@report
def top_affinities(t: Catalog, k: int = 1) -> DataFrame:
    """Each market's ``k`` most over-indexed genres, ties by genre name."""
    grid = country_genre_over_index(t)
    ranked = top_k_per_group(grid, ["country_name"], [F.col("over_index").desc(), F.col("genre_name")], k)
    return ranked.select(
        "country_name", F.col("rank").cast("int").alias("rank"), "genre_name", "over_index", "sessions"
    ).orderBy("country_name", "rank")


TOP_AFFINITIES_SQL = (
    "WITH o AS (" + COUNTRY_GENRE_OVER_INDEX_SQL + """)
SELECT country_name, rank::INT AS rank, genre_name, over_index, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY over_index DESC, genre_name) AS rank FROM o)
WHERE rank <= 1 ORDER BY 1, 2
"""
)


@report
def market_playlists(t: Catalog, k: int = 50) -> DataFrame:
    """Each market's ``k`` most played tracks among the plays of genres that over-index there,
    ties by track id.  ``title`` is null for unknown tracks."""
    favoured = country_genre_over_index(t).where(F.col("over_index") > 1).select("country_name", "genre_name")
    plays = (
        market_plays(t).join(t.genres.select("genre_id", "genre_name"), "genre_id")
        .groupBy("country_name", "genre_name", "track_id")
        .agg(rows().alias("_n"))
        .join(favoured, ["country_name", "genre_name"], "left_semi")
        .groupBy("country_name", "track_id")
        .agg(F.sum("_n").cast("long").alias("plays"))
    )
    ranked = top_k_per_group(plays, ["country_name"], [F.col("plays").desc(), F.col("track_id")], k)
    return ranked.join(t.tracks.select("track_id", "title"), "track_id", "left").select(
        "country_name", F.col("rank").cast("int").alias("rank"), "track_id", "title", "plays"
    )


MARKET_PLAYLISTS_SQL = (
    "WITH o AS (" + COUNTRY_GENRE_OVER_INDEX_SQL + """),
p AS (SELECT c.country_name, s.track_id, count(*) AS plays
      FROM listening_sessions s JOIN countries c USING (country_code) JOIN genres g USING (genre_id)
      JOIN o ON o.country_name = c.country_name AND o.genre_name = g.genre_name WHERE o.over_index > 1 GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY plays DESC, track_id) AS rank FROM p)
SELECT r.country_name, r.rank::INT AS rank, r.track_id, t.title, r.plays
FROM r LEFT JOIN tracks t USING (track_id) WHERE r.rank <= 50
"""
)


@report
def conversion_opportunity(t: Catalog, uplift: float = 0.10) -> DataFrame:
    """Markets ranked by share of Free-tier plays, with distinct Free listeners and the
    conversions an ``uplift`` of them would give."""
    free = F.col("subscription_tier") == "Free"
    agg = market_plays(t).groupBy("country_name").agg(
        rows().alias("sessions"),
        F.count_if(free).alias("free_sessions"),
        F.count_distinct(F.when(free, F.col("user_id"))).alias("free_listeners"),
    )
    return (
        agg.withColumn("free_share", div(F.col("free_sessions"), F.col("sessions")))
        .withColumn("potential_conversions", F.col("free_listeners") * F.lit(float(uplift)))
        .withColumn("rank", F.rank().over(Window.orderBy(F.col("free_share").desc())).cast("int"))
        .select("country_name", "sessions", "free_sessions", "free_share", "free_listeners",
                "potential_conversions", "rank")
        .orderBy("rank", "country_name")
    )


CONVERSION_OPPORTUNITY_SQL = """
WITH a AS (SELECT c.country_name, count(*)::BIGINT AS sessions,
                  count(*) FILTER (WHERE s.subscription_tier = 'Free')::BIGINT AS free_sessions,
                  count(DISTINCT CASE WHEN s.subscription_tier = 'Free' THEN s.user_id END)::BIGINT AS free_listeners
           FROM listening_sessions s JOIN countries c USING (country_code) GROUP BY 1)
SELECT country_name, sessions, free_sessions, free_sessions::DOUBLE / sessions AS free_share, free_listeners,
       free_listeners * 0.10 AS potential_conversions,
       (rank() OVER (ORDER BY free_sessions::DOUBLE / sessions DESC))::INT AS rank
FROM a ORDER BY rank, country_name
"""
