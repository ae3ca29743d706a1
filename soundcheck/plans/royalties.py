"""Royalties: what each artist is owed per month, and what is withheld."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import year_month
from soundcheck.plans.base import report, rows
from soundcheck.plans.fraud import flag_fraud
from soundcheck.sources.catalog import Catalog


@report
def artist_royalty_statement(t: Catalog, min_seconds: float = 30) -> DataFrame:
    """Per month and artist: plays and revenue that are payable, and those withheld.

    A play is withheld when its account is flagged, when it is shorter than ``min_seconds`` (or of
    unknown length), or when its id was also sent with other contents; then all its versions
    are.  Identical rows count once, so sending a row again changes nothing.  Plays without a
    start time or a known artist are left out.
    """
    # Partitioned by id, the plays are compared and their versions counted in one shuffle.
    plays = t.sessions.repartition("session_id").distinct()
    disputed = rows().over(Window.partitionBy("session_id")) > 1
    short = F.coalesce(F.col("listen_seconds") < F.lit(min_seconds), F.lit(True))
    per_user = (
        plays.select("*", (disputed | short).alias("_held"))
        .where(F.col("listen_start_ts").isNotNull() & F.col("artist_id").isNotNull())
        .groupBy("user_id", "artist_id", year_month("listen_start_ts").alias("year_month"), "_held")
        .agg(rows().alias("_n"), F.sum("estimated_revenue_usd").alias("_rev"))
    )
    held = F.col("_held") | F.col("is_fraud")

    def total(column: str, condition, kind: str):
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(kind)

    per_artist = flag_fraud(per_user, t).groupBy("year_month", "artist_id").agg(
        total("_n", ~held, "long").alias("payable_plays"),
        total("_rev", ~held, "decimal(28,6)").alias("payable_revenue"),
        total("_n", held, "long").alias("withheld_plays"),
        total("_rev", held, "decimal(28,6)").alias("withheld_revenue"),
    )
    return per_artist.join(t.artists.select("artist_id", "artist_name"), "artist_id").select(
        "year_month", "artist_id", "artist_name", "payable_plays", "payable_revenue", "withheld_plays", "withheld_revenue"
    )


ARTIST_ROYALTY_STATEMENT_SQL = """
WITH d AS (SELECT DISTINCT * FROM listening_sessions),
v AS (SELECT *, count(*) OVER (PARTITION BY session_id) > 1 AS disputed FROM d),
p AS (SELECT strftime(v.listen_start_ts, '%Y-%m') AS year_month, a.artist_id, a.artist_name, v.estimated_revenue_usd AS r,
             v.disputed OR v.listen_seconds IS NULL OR v.listen_seconds < 30
             OR v.user_id IN (SELECT user_id FROM users WHERE is_fraud_cluster) AS held
      FROM v JOIN artists a USING (artist_id) WHERE v.listen_start_ts IS NOT NULL)
SELECT year_month, artist_id, artist_name, count(*) FILTER (WHERE NOT held) AS payable_plays,
       coalesce(sum(r) FILTER (WHERE NOT held), 0)::DECIMAL(28,6) AS payable_revenue,
       count(*) FILTER (WHERE held) AS withheld_plays,
       coalesce(sum(r) FILTER (WHERE held), 0)::DECIMAL(28,6) AS withheld_revenue
FROM p GROUP BY 1, 2, 3
"""
