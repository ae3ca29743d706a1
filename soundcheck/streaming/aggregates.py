"""Continuously maintained aggregates over arriving plays and subscription events.

The stream de-duplicates (by play id, event id, or listener and hour) within an event-time
watermark, so rows up to 60 days behind the latest event time seen are still counted and each
id counts once.  Every micro-batch adds its new rows to the running totals and rewrites the
result table, in both only the months that it touches; these are few, as older rows are late.

Each month's totals are kept twice, in two slots.  A batch reads the newer slot written before
it and overwrites the other, so a batch replayed after a failure starts from the same totals
as the first time and counts nothing twice.

By default a job processes the files present and stops.  With ``every`` (such as "1 minute")
it keeps running and looks for new files at that interval; ``spark.streams.active`` lists it.
Read the result table anew to see later results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from soundcheck.functions.columns import year_month
from soundcheck.plans.base import div, fraud_user_ids
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import EVENTS, PLAYS
from soundcheck.streaming.common import (
    LATENESS,
    StreamPaths,
    file_stream,
    make_table,
    run_to_completion,
    stream_paths,
    use_disk_state,
)


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Overwrite the partitions of the table at ``path`` that ``df`` has rows for."""
    writer = df.repartition(*parts).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def add_to_totals(new: DataFrame, months: list[str], batch_id: int, keys: Sequence[str], path: str,
                  schema: StructType) -> DataFrame:
    """Add the sums in ``new`` (``month``, ``keys`` and measures) to the totals at ``path``, and
    return the totals of its ``months``."""
    touched = new.sparkSession.read.schema(schema).parquet(path).where(F.col("month").isin(months))
    before = touched.where(F.col("batch_id") < batch_id)
    newest = before.groupBy("month").agg(F.max_by("slot", "batch_id").alias("slot"))
    sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in new.schema if f.name not in ("month", *keys)]
    merged = (
        new.unionByName(before.join(newest, ["month", "slot"]).select(new.columns))
        .groupBy("month", *keys)
        .agg(*sums)
        .join(newest, "month", "left")
        .withColumn("slot", F.coalesce(1 - F.col("slot"), F.lit(0)))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    _replace_parts(merged, path, "month", "slot")
    written = new.sparkSession.read.schema(schema).parquet(path)
    return written.where(F.col("month").isin(months) & (F.col("batch_id") == batch_id)).drop("slot", "batch_id")


def maintain(
    spark: SparkSession,
    rows: DataFrame,
    event_time: str,
    dedup_keys: Sequence[str],
    partial: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    paths: StreamPaths,
    every: str | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> DataFrame:
    """Keep the result table up to date with ``rows``, and return it sorted by ``keys``.

    ``partial`` sums up a batch by ``month`` and ``keys``; ``finish`` turns totals into the result.
    """
    use_disk_state(spark)
    sums = partial(spark.createDataFrame([], rows.schema))
    totals_schema = StructType([*sums.schema.fields]).add("slot", IntegerType()).add("batch_id", LongType())
    result_schema = finish(sums).schema
    make_table(spark, paths.totals, totals_schema, "month", "slot")
    make_table(spark, paths.result, result_schema, "month")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        new = partial(batch.drop("_event_time")).persist()
        months = [row["month"] for row in new.select("month").distinct().collect()]
        if months:
            totals = add_to_totals(new, months, batch_id, keys, paths.totals, totals_schema)
            _replace_parts(finish(totals), paths.result, "month")
        new.unpersist()

    # Watermarks need a zoned timestamp; the cast keeps the order of the zone-less times.
    timed = rows.withColumn("_event_time", F.col(event_time).cast("timestamp"))
    deduped = timed.withWatermark("_event_time", LATENESS).dropDuplicatesWithinWatermark(list(dedup_keys))
    writer = deduped.writeStream.foreachBatch(add_batch).option("checkpointLocation", paths.checkpoint)
    if every:
        writer.trigger(processingTime=every).start()
    else:
        run_to_completion(writer.trigger(availableNow=True).start())
    return spark.read.schema(result_schema).parquet(paths.result).drop("month").orderBy(*keys)


def _plays(spark: SparkSession, root: str, source: str | None, files_per_batch: int | None) -> DataFrame:
    src = source or f"{root}/listening_sessions.parquet"
    return file_stream(spark, src, PLAYS, files_per_batch).where(F.col("listen_start_ts").isNotNull())


def hour_start(ts: str) -> Column:
    """Start of the hourly window holding ``ts`` (a timestamp without zone)."""
    return F.window(ts, "1 hour")["start"]


def _amount(total: str) -> Column:
    """A sum of money as a double, 0 where every amount was null."""
    return F.coalesce(F.col(total), F.lit(0)).cast("double")


def _month(ts: str) -> Column:
    """The month whose totals a row belongs to."""
    return year_month(ts).alias("month")


def stream_hourly_plays_by_market(spark: SparkSession, root: str, out: str | None = None,
                                  source: str | None = None, files_per_batch: int | None = None,
                                  every: str | None = None) -> DataFrame:
    """Distinct plays per market (country code as sent) in hourly windows of play start."""
    paths = stream_paths(spark, root, "hourly_plays_by_market", out)
    plays = _plays(spark, root, source, files_per_batch).where(F.col("country_code").isNotNull())

    def partial(b: DataFrame) -> DataFrame:
        window_start = hour_start("listen_start_ts").alias("window_start")
        return b.groupBy(_month("listen_start_ts"), window_start, "country_code").agg(F.count(F.lit(1)).alias("plays"))

    return maintain(spark, plays, "listen_start_ts", ["session_id"], partial, ["window_start", "country_code"], paths, every)


def stream_daily_revenue_by_tier(spark: SparkSession, root: str, out: str | None = None,
                                 source: str | None = None, files_per_batch: int | None = None,
                                 every: str | None = None) -> DataFrame:
    """Distinct plays and their revenue per day and play-time tier."""
    paths = stream_paths(spark, root, "daily_revenue_by_tier", out)
    plays = _plays(spark, root, source, files_per_batch).where(F.col("subscription_tier").isNotNull())

    def partial(b: DataFrame) -> DataFrame:
        day, tier = F.to_date("listen_start_ts").alias("day"), F.col("subscription_tier").alias("tier")
        return b.groupBy(_month("listen_start_ts"), day, tier).agg(
            F.count(F.lit(1)).alias("plays"), F.sum("estimated_revenue_usd").alias("revenue")
        )

    return maintain(spark, plays, "listen_start_ts", ["session_id"], partial, ["day", "tier"], paths, every,
                    lambda totals: totals.withColumn("revenue", _amount("revenue")))


def stream_hourly_active_listeners(spark: SparkSession, root: str, out: str | None = None,
                                   source: str | None = None, files_per_batch: int | None = None,
                                   every: str | None = None) -> DataFrame:
    """Distinct active listeners per hour of play start (unknown users included).

    De-duplicating on (listener, hour) makes each listener count once per hour, so the
    counts of the batches simply add up."""
    paths = stream_paths(spark, root, "hourly_active_listeners", out)
    plays = _plays(spark, root, source, files_per_batch).withColumn("window_start", hour_start("listen_start_ts"))

    def partial(b: DataFrame) -> DataFrame:
        return b.groupBy(_month("listen_start_ts"), "window_start").agg(F.count(F.lit(1)).alias("listeners"))

    return maintain(spark, plays, "listen_start_ts", ["user_id", "window_start"], partial, ["window_start"], paths, every)


def stream_daily_fraud_share(spark: SparkSession, root: str, out: str | None = None,
                             source: str | None = None, files_per_batch: int | None = None,
                             every: str | None = None) -> DataFrame:
    """Distinct plays per day split into the flagged fraud cohort and legitimate listeners.

    The flags come from the static users table, joined to each micro-batch."""
    paths = stream_paths(spark, root, "daily_fraud_share", out)
    plays = _plays(spark, root, source, files_per_batch)
    flagged = fraud_user_ids(Catalog.load(spark, root)).distinct().withColumn("_fraud", F.lit(True))

    def partial(b: DataFrame) -> DataFrame:
        marked = b.join(flagged, "user_id", "left")
        return marked.groupBy(_month("listen_start_ts"), F.to_date("listen_start_ts").alias("day")).agg(
            F.count_if(F.col("_fraud").isNotNull()).alias("fraud_plays"),
            F.count_if(F.col("_fraud").isNull()).alias("legit_plays"),
        )

    def with_share(totals: DataFrame) -> DataFrame:
        return totals.withColumn("fraud_share", div(F.col("fraud_plays"), F.col("fraud_plays") + F.col("legit_plays")))

    return maintain(spark, plays, "listen_start_ts", ["session_id"], partial, ["day"], paths, every, with_share)


def stream_monthly_mrr_by_event(spark: SparkSession, root: str, out: str | None = None,
                                source: str | None = None, files_per_batch: int | None = None,
                                every: str | None = None) -> DataFrame:
    """Distinct events and their MRR change per month and event type (as sent); replays,
    which share an event id, count once."""
    paths = stream_paths(spark, root, "monthly_mrr_by_event", out)
    src = source or f"{root}/subscription_events.parquet"
    events = file_stream(spark, src, EVENTS, files_per_batch).where(F.col("event_ts").isNotNull())

    def partial(b: DataFrame) -> DataFrame:
        return b.groupBy(_month("event_ts"), year_month("event_ts").alias("year_month"), "event_type").agg(
            F.count(F.lit(1)).alias("events"), F.sum("mrr_change_usd").alias("mrr_change")
        )

    return maintain(spark, events, "event_ts", ["event_id"], partial, ["year_month", "event_type"], paths, every,
                    lambda totals: totals.withColumn("mrr_change", _amount("mrr_change")))


# Batch statements of the same results, for checking the streams against.
STREAM_HOURLY_PLAYS_BY_MARKET_SQL = """
WITH d AS (SELECT DISTINCT ON (session_id) * FROM listening_sessions
           WHERE listen_start_ts IS NOT NULL AND country_code IS NOT NULL)
SELECT date_trunc('hour', listen_start_ts) AS window_start, country_code, count(*)::BIGINT AS plays
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_DAILY_REVENUE_BY_TIER_SQL = """
WITH d AS (SELECT DISTINCT ON (session_id) * FROM listening_sessions
           WHERE listen_start_ts IS NOT NULL AND subscription_tier IS NOT NULL)
SELECT CAST(listen_start_ts AS DATE) AS day, subscription_tier AS tier, count(*)::BIGINT AS plays,
       coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_HOURLY_ACTIVE_LISTENERS_SQL = """
SELECT date_trunc('hour', listen_start_ts) AS window_start, count(DISTINCT user_id)::BIGINT AS listeners
FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1 ORDER BY 1
"""

STREAM_MONTHLY_MRR_BY_EVENT_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM subscription_events WHERE event_ts IS NOT NULL)
SELECT strftime(event_ts, '%Y-%m') AS year_month, event_type, count(*)::BIGINT AS events,
       coalesce(sum(mrr_change_usd), 0)::DOUBLE AS mrr_change
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

STREAM_DAILY_FRAUD_SHARE_SQL = """
WITH d AS (SELECT DISTINCT ON (session_id) * FROM listening_sessions WHERE listen_start_ts IS NOT NULL),
m AS (SELECT CAST(d.listen_start_ts AS DATE) AS day,
             count(*) FILTER (WHERE f.user_id IS NOT NULL)::BIGINT AS fraud_plays,
             count(*) FILTER (WHERE f.user_id IS NULL)::BIGINT AS legit_plays
      FROM d LEFT JOIN (SELECT DISTINCT user_id FROM users WHERE is_fraud_cluster) f ON f.user_id = d.user_id
      GROUP BY 1)
SELECT day, fraud_plays, legit_plays, fraud_plays::DOUBLE / (fraud_plays + legit_plays) AS fraud_share
FROM m ORDER BY 1
"""
