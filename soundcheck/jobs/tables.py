"""Table-writing jobs: load the star schema, build the wide play table, write the fraud
and legitimate extracts, validate plays into clean and quarantine tables, and upsert
each subscriber's current tier."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.functions.columns import weekday_name
from soundcheck.jobs.output import output_root, write_table
from soundcheck.plans.churn import event_tier
from soundcheck.plans.enriched import enriched_sessions
from soundcheck.plans.fraud import fraud_sessions, legitimate_sessions
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import PLAYS, TABLES


def load_star_schema(spark: SparkSession, root: str, out: str | None = None, fmt: str = "parquet",
                     multi_line: Collection[str] = ()) -> DataFrame:
    """Load the nine raw tables with declared types and write them as typed Parquet tables.

    Every table is resolved before anything is written, so a missing table stops the job
    with a :class:`~soundcheck.MissingTableError` naming it and no output.  Each written
    table is registered as a temporary view under its name.  Returns one row per table:
    ``table_name`` and ``rows`` loaded (counted from the written files' metadata).
    ``multi_line`` names the tables whose CSV fields may hold line breaks.
    """
    t = Catalog.load(spark, root, fmt, multi_line).require(TABLES)
    dest = output_root(spark, root, out) + "/typed"
    counts = None
    for name in TABLES:
        written = write_table(t.table(name), dest, name)
        written.createOrReplaceTempView(name)
        c = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts.orderBy("table_name")


def enriched_sessions_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the wide play table (every play with calendar fields and lookups)."""
    dest = output_root(spark, root, out)
    return write_table(enriched_sessions(spark, root), dest, "enriched_sessions")


def fraud_sessions_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the plays of users flagged as a suspected fraud cluster, rows unchanged."""
    t = Catalog.load(spark, root)
    return write_table(fraud_sessions(t), output_root(spark, root, out), "fraud_sessions")


def legitimate_sessions_extract(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every play not attributable to a flagged user (for royalty and reporting use)."""
    t = Catalog.load(spark, root)
    return write_table(legitimate_sessions(t), output_root(spark, root, out), "legitimate_sessions")


def play_rejection_reason(t: Catalog) -> DataFrame:
    """Every play with ``reason``: the first failed validation rule, or null when it passes."""
    codes = t.countries.select(F.col("country_code").alias("_code")).distinct().withColumn("_code_ok", F.lit(True))
    tiers = t.plans.select(F.col("plan_name").alias("_tier")).distinct().withColumn("_tier_ok", F.lit(True))
    ts = F.col("listen_start_ts")
    reason = (
        F.when(ts.isNull(), F.lit("missing_time"))
        .when(F.col("session_weekday").isNull() | (F.col("session_weekday") != weekday_name(ts)), F.lit("bad_weekday"))
        .when(F.col("_code_ok").isNull(), F.lit("bad_country"))
        .when(F.col("_tier_ok").isNull(), F.lit("bad_tier"))
        .when(F.col("listen_seconds").isNull() | (F.col("listen_seconds") < 0), F.lit("bad_listen"))
        .when(F.col("skipped").isNull(), F.lit("missing_flag"))
        .when(F.col("estimated_revenue_usd").isNull() | (F.col("estimated_revenue_usd") < 0), F.lit("bad_revenue"))
    )
    checked = (
        t.sessions.join(codes, F.col("country_code") == F.col("_code"), "left")
        .join(tiers, F.col("subscription_tier") == F.col("_tier"), "left")
    )
    return checked.select(*[f.name for f in PLAYS.fields], reason.alias("reason"))


SESSION_QUARANTINE_SQL = """
SELECT session_id, user_id,
  CASE WHEN listen_start_ts IS NULL THEN 'missing_time'
       WHEN session_weekday IS NULL OR session_weekday <> dayname(listen_start_ts) THEN 'bad_weekday'
       WHEN country_code IS NULL OR country_code NOT IN (SELECT country_code FROM countries) THEN 'bad_country'
       WHEN subscription_tier IS NULL OR subscription_tier NOT IN (SELECT plan_name FROM plans) THEN 'bad_tier'
       WHEN listen_seconds IS NULL OR listen_seconds < 0 THEN 'bad_listen'
       WHEN skipped IS NULL THEN 'missing_flag'
       WHEN estimated_revenue_usd IS NULL OR estimated_revenue_usd < 0 THEN 'bad_revenue' END AS reason
FROM listening_sessions
"""


def session_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate plays in one pass: passing rows go to ``plays_clean``, failing rows with
    their reason to ``plays_quarantine``.  Returns the quarantine rows
    (``session_id, user_id, reason``).

    The validated rows are written once, partitioned by outcome, and the two tables are
    the two partitions, so the source is scanned and checked a single time.
    """
    t = Catalog.load(spark, root)
    dest = output_root(spark, root, out)
    validated = play_rejection_reason(t).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_table(validated, dest, "play_validation", partition_by=["outcome"])
    # With a declared schema, an outcome without rows is an empty table and not a missing folder.
    written = spark.read.schema(validated.schema).parquet(f"{dest}/play_validation")
    cols = [f.name for f in PLAYS.fields]
    clean = written.where("outcome = 'clean'").select(*cols)
    clean.createOrReplaceTempView("plays_clean")
    quarantine = written.where("outcome = 'quarantine'").select(*cols, "reason")
    quarantine.createOrReplaceTempView("plays_quarantine")
    return quarantine.select("session_id", "user_id", "reason")


def current_tiers(t: Catalog) -> DataFrame:
    """Each users row and each subscriber seen in events, with the current tier: the tier
    of the user's latest event (greatest time, then greatest id) when it has one, else the
    stored profile tier; ``tier_source`` says which."""
    ev = t.events.where(F.col("user_id").isNotNull())
    latest = ev.groupBy("user_id").agg(
        F.max_by(event_tier(), F.struct("event_ts", "event_id")).alias("event_tier")
    )
    users = t.users
    merged = users.join(latest, "user_id", "full_outer")
    has_event_tier = F.col("event_tier").isNotNull()
    return merged.select(
        "user_id",
        "age",
        F.when(has_event_tier, F.col("event_tier")).otherwise(F.col("subscription_tier")).alias("subscription_tier"),
        "is_fraud_cluster",
        "country_code",
        "registered_ts",
        F.when(has_event_tier, F.lit("event")).otherwise(F.lit("profile")).alias("tier_source"),
    )


USER_TIER_UPSERT_SQL = """
WITH e AS (SELECT * FROM subscription_events WHERE user_id IS NOT NULL),
l AS (SELECT user_id, arg_max_null(CASE WHEN lower(event_type) = 'churn' THEN 'Free' ELSE to_tier END,
                              (event_ts, event_id)) AS et FROM e GROUP BY 1),
m AS (SELECT coalesce(u.user_id, l.user_id) AS user_id, u.subscription_tier AS st, l.et FROM users u
      FULL OUTER JOIN l ON l.user_id = u.user_id)
SELECT user_id, CASE WHEN et IS NOT NULL THEN et ELSE st END AS subscription_tier,
       CASE WHEN et IS NOT NULL THEN 'event' ELSE 'profile' END AS tier_source FROM m
"""


def user_tier_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the users table with each subscriber's current tier merged in (updating known
    users, inserting subscribers missing from it).  The result depends only on the inputs,
    so rerunning on the same input rewrites the same table.  Returns
    ``user_id, subscription_tier, tier_source``."""
    t = Catalog.load(spark, root)
    written = write_table(current_tiers(t), output_root(spark, root, out), "users_current")
    return written.select("user_id", "subscription_tier", "tier_source")


LOAD_STAR_SCHEMA_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows FROM {name}" for name in TABLES
) + " ORDER BY 1"


FRAUD_SESSIONS_EXTRACT_SQL = """
SELECT * FROM listening_sessions WHERE user_id IN (SELECT user_id FROM users WHERE is_fraud_cluster)
"""

LEGITIMATE_SESSIONS_EXTRACT_SQL = """
SELECT * FROM listening_sessions WHERE user_id NOT IN (SELECT user_id FROM users WHERE is_fraud_cluster)
"""

QUARANTINED_PLAYS_SQL = "SELECT * FROM (" + SESSION_QUARANTINE_SQL + ") WHERE reason IS NOT NULL"
