"""Jobs over all plays: repair dirty fields, sum plays up for the dashboard, and keep monthly listener snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.functions.columns import weekday_name, year_month
from soundcheck.jobs.output import output_root, write_table
from soundcheck.operators.joins import lookup
from soundcheck.plans.base import cohort_label, partial_measures, report
from soundcheck.plans.fraud import flag_fraud
from soundcheck.plans.snapshots import listener_month_snapshot
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import PLAYS


@report
def repaired_plays(t: Catalog) -> DataFrame:
    """Every play with what can be known put right, and ``repaired``: whether anything changed.

    * market codes lose outer spaces and lower case, if that gives a known code
    * the weekday is that of the start time
    * a missing artist or genre is taken from the track
    * a listen length below 0 or above the track's length becomes null

    Repairing the result again changes nothing.
    """
    codes = t.countries.select(F.col("country_code").alias("_code")).distinct()
    tracks = t.tracks.select(
        "track_id", F.col("artist_id").alias("_artist"), F.col("genre_id").alias("_genre"), F.col("duration_seconds").alias("_length"),
        F.lit(True).alias("_known"),
    )
    plays = lookup(t.sessions, tracks, "track_id", ["_artist", "_genre", "_length", "_known"])
    plays = plays.join(codes, F.upper(F.trim("country_code")) == F.col("_code"), "left")
    impossible = F.col("_known").isNotNull() & ((F.col("listen_seconds") < 0) | (F.col("listen_seconds") > F.col("_length")))
    repairs = {
        "country_code": F.coalesce("_code", "country_code"),
        "session_weekday": F.coalesce(weekday_name("listen_start_ts"), "session_weekday"),
        "artist_id": F.coalesce("artist_id", "_artist"),
        "genre_id": F.coalesce("genre_id", "_genre"),
        "listen_seconds": F.when(~F.coalesce(impossible, F.lit(False)), F.col("listen_seconds")),
    }
    unchanged = F.lit(True)
    for name, value in repairs.items():
        unchanged = unchanged & value.eqNullSafe(F.col(name))
    return plays.select(*[repairs.get(f.name, F.col(f.name)).alias(f.name) for f in PLAYS.fields], (~unchanged).alias("repaired"))


REPAIRED_PLAYS_SQL = """
WITH r AS (
  SELECT s.*, coalesce(c.country_code, s.country_code) AS code, coalesce(dayname(s.listen_start_ts), s.session_weekday) AS day,
         coalesce(s.artist_id, t.artist_id) AS artist, coalesce(s.genre_id, t.genre_id) AS genre,
         CASE WHEN t.track_id IS NOT NULL AND (s.listen_seconds < 0 OR s.listen_seconds > t.duration_seconds) THEN NULL
              ELSE s.listen_seconds END AS listened
  FROM listening_sessions s LEFT JOIN tracks t USING (track_id)
  LEFT JOIN countries c ON c.country_code = upper(trim(s.country_code)))
SELECT session_id, user_id, track_id, artist AS artist_id, genre AS genre_id, device_id, code AS country_code, listen_start_ts,
       day AS session_weekday, listened AS listen_seconds, skipped, new_artist_discovered, subscription_tier, estimated_revenue_usd,
       code IS DISTINCT FROM country_code OR day IS DISTINCT FROM session_weekday OR artist IS DISTINCT FROM artist_id
       OR genre IS DISTINCT FROM genre_id OR listened IS DISTINCT FROM listen_seconds AS repaired
FROM r
"""


@report
def play_summary(t: Catalog) -> DataFrame:
    """Counts and sums of all plays per month, market, genre, play-time tier and cohort.

    Missing and unknown values form groups of their own, so no play is lost.  Rates follow from the
    counts: skip rate is ``skips / skip_known``.
    """
    per_user = t.sessions.groupBy(
        "user_id", year_month("listen_start_ts").alias("year_month"), "country_code", "genre_id", F.col("subscription_tier").alias("tier")
    ).agg(*partial_measures())
    named = lookup(lookup(flag_fraud(per_user, t), t.countries, "country_code", ["country_name"]), t.genres, "genre_id", ["genre_name"])

    def total(column: str, kind: str):
        return F.coalesce(F.sum(column), F.lit(0)).cast(kind)

    return named.groupBy(
        "year_month", "country_name", "genre_name", "tier", cohort_label(F.col("is_fraud")).alias("cohort")
    ).agg(
        total("_n", "long").alias("sessions"),
        total("_ss", "long").alias("skips"),
        total("_sn", "long").alias("skip_known"),
        total("_ds", "long").alias("discoveries"),
        total("_dn", "long").alias("discovery_known"),
        total("_ls", "double").alias("listen_seconds"),
        total("_ln", "long").alias("listen_known"),
        total("_rev", "decimal(28,6)").alias("revenue"),
    )


PLAY_SUMMARY_SQL = """
SELECT strftime(s.listen_start_ts, '%Y-%m') AS year_month, c.country_name, g.genre_name, s.subscription_tier AS tier,
       CASE WHEN s.user_id IN (SELECT user_id FROM users WHERE is_fraud_cluster) THEN 'Fraud' ELSE 'Legitimate' END AS cohort,
       count(*) AS sessions, count(*) FILTER (WHERE skipped) AS skips, count(skipped) AS skip_known,
       count(*) FILTER (WHERE new_artist_discovered) AS discoveries, count(new_artist_discovered) AS discovery_known,
       coalesce(sum(listen_seconds), 0)::DOUBLE AS listen_seconds, count(listen_seconds) AS listen_known,
       coalesce(sum(estimated_revenue_usd), 0)::DECIMAL(28,6) AS revenue
FROM listening_sessions s LEFT JOIN countries c USING (country_code) LEFT JOIN genres g USING (genre_id) GROUP BY 1, 2, 3, 4, 5
"""


def sessions_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all plays, repaired as far as possible."""
    return write_table(repaired_plays(spark, root), output_root(spark, root, out), "plays_repaired")


def play_summary_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the summary of all plays that month, market, genre, tier and fraud figures can be taken from."""
    return write_table(play_summary(spark, root), output_root(spark, root, out), "play_summary")


def listener_month_snapshot_build(spark: SparkSession, root: str, out: str | None = None, since: str | None = None) -> DataFrame:
    """Write the monthly listener snapshots, one folder per month, and return the whole table.

    With ``since`` (``yyyy-MM``), only months from then on are replaced and earlier ones stay as they
    were written; otherwise all are.
    """
    months = listener_month_snapshot(spark, root)
    if since:
        months = months.where(F.col("year_month") >= since)
    path = f"{output_root(spark, root, out)}/listener_month_snapshot"
    # Rebalancing gives each month few files, and a month too large for one task several.
    months.hint("rebalance", "year_month").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if since else "static").partitionBy("year_month").parquet(path)
    return spark.read.schema(months.schema).parquet(path).select(months.columns)
