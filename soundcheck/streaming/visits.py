"""Visits kept up to date while plays stream in, late ones included.

A late play may lengthen a visit or join two into one, so visits already written must change.  The job
keeps the plays seen and a log of visits, both in one folder per batch.  A batch finds the visits
that its plays come near to, computes them anew from their plays and the new ones, and logs the
outcome: new and changed visits, and those that went up in others.  The latest entry of a visit counts.

A batch reads only what the batches before it have written and overwrites its own folders, so one that
is replayed after a failure gives the same result.  No state grows in memory, and however late a play comes,
it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soundcheck.plans.visits import PAUSE_MINUTES, listening_visits
from soundcheck.sources.schemas import PLAYS
from soundcheck.streaming.common import file_stream, make_table, run_to_completion, stream_paths

_PLAY = StructType([PLAYS[c] for c in ("user_id", "session_id", "track_id", "listen_start_ts")])
_VISIT = "user_id bigint, visit_start timestamp_ntz, last_play_start timestamp_ntz, plays bigint, tracks bigint"


def _earliest(df: DataFrame, ts: str) -> Column | None:
    """The smallest ``ts`` as a literal, which file statistics can be compared with."""
    found = df.agg(F.min(ts).cast("string")).first()[0]
    return None if found is None else F.lit(found).cast("timestamp_ntz")


def _days(start: Column, stop: Column) -> Column:
    return F.explode(F.sequence(F.to_date(start), F.to_date(stop))).alias("_day")


def current_visits(log: DataFrame) -> DataFrame:
    """The visits that hold after all entries of the log."""
    # A batch may log a visit both as gone and with its plays: then it has them.
    latest = log.groupBy("user_id", "visit_start").agg(F.max(F.struct("batch_id", "plays", "last_play_start", "tracks")).alias("_entry"))
    return latest.select("user_id", "visit_start", "_entry.last_play_start", "_entry.plays", "_entry.tracks").where(F.col("plays") > 0)


def near_visits(visits: DataFrame, plays: DataFrame, pause_minutes: int) -> DataFrame:
    """The ``visits`` that one of ``plays`` falls into, or comes before or after without a pause."""
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    at = plays.select("user_id", F.col("listen_start_ts").alias("_at"), F.to_date("listen_start_ts").alias("_day"))
    known = visits.select("*", _days(F.col("visit_start") - pause, F.col("last_play_start") + pause))
    meet = (F.col("_at") > F.col("visit_start") - pause) & (F.col("_at") < F.col("last_play_start") + pause)
    return known.join(at, ["user_id", "_day"]).where(meet).select(*visits.columns).distinct()


def stream_listening_visits(spark: SparkSession, root: str, out: str | None = None, source: str | None = None,
                            files_per_batch: int | None = None, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Visits of all listeners: process the play files that have arrived, then write the table of visits and return it."""
    paths = stream_paths(spark, root, "listening_visits", out)
    seen, log = f"{paths.totals}/plays", f"{paths.totals}/visits"
    play_schema = StructType([*_PLAY.fields]).add("batch_id", "long")
    log_schema = StructType([*spark.createDataFrame([], _VISIT).schema.fields]).add("batch_id", "long")
    make_table(spark, seen, play_schema, "batch_id")
    make_table(spark, log, log_schema, "batch_id")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        session, before = batch.sparkSession, F.col("batch_id") < batch_id
        arrived = Observation()
        plays = batch.select(*_PLAY.names).observe(arrived, F.min("listen_start_ts").cast("string").alias("first"))
        plays.write.mode("overwrite").parquet(f"{seen}/batch_id={batch_id}")
        if arrived.get["first"] is None:
            return
        first = F.lit(arrived.get["first"]).cast("timestamp_ntz")
        new = session.read.schema(_PLAY).parquet(f"{seen}/batch_id={batch_id}")
        # Entries of a visit never shorten it, so its latest entry is there if any is.
        recent = F.col("last_play_start") > first - F.make_dt_interval(mins=F.lit(pause_minutes))
        logged = session.read.schema(log_schema).parquet(log).where(before & recent)
        if logged.isEmpty():
            listening_visits(new, pause_minutes).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
            return
        near = near_visits(current_visits(logged), new, pause_minutes).persist()
        begun = _earliest(near, "visit_start")
        if begun is None:
            begun = F.lit(None)
        spans = near.select("user_id", "visit_start", "last_play_start", _days(F.col("visit_start"), F.col("last_play_start")))
        known = session.read.schema(play_schema).parquet(seen).where(before & (F.col("listen_start_ts") >= begun)).withColumn("_day", F.to_date("listen_start_ts"))
        again = known.join(spans, ["user_id", "_day"]).where(F.col("listen_start_ts").between(F.col("visit_start"), F.col("last_play_start")))
        changed = listening_visits(new.union(again.select(*_PLAY.names)), pause_minutes)
        # A visit that now begins earlier, within another one, is gone: it has no plays any more.
        gone = near.select("user_id", "visit_start", "last_play_start", F.lit(0).alias("plays"), F.lit(0).alias("tracks"))
        changed.union(gone).write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")
        near.unpersist()

    stream = file_stream(spark, source or f"{root}/listening_sessions.parquet", PLAYS, files_per_batch)
    arriving = stream.where(F.col("listen_start_ts").isNotNull()).writeStream.foreachBatch(add_batch)
    run_to_completion(arriving.option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start())
    current_visits(spark.read.schema(log_schema).parquet(log)).write.mode("overwrite").parquet(paths.result)
    return spark.read.schema(_VISIT).parquet(paths.result)


# Batch statement of the same result, for checking the stream against.
STREAM_LISTENING_VISITS_SQL = """
WITH p AS (SELECT *, lag(listen_start_ts) OVER (PARTITION BY user_id ORDER BY listen_start_ts) AS before
           FROM listening_sessions WHERE listen_start_ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR listen_start_ts >= before + INTERVAL 30 MINUTE)
                    OVER (PARTITION BY user_id ORDER BY listen_start_ts) AS visit FROM p)
SELECT user_id, min(listen_start_ts) AS visit_start, max(listen_start_ts) AS last_play_start,
       count(DISTINCT session_id) AS plays, count(DISTINCT track_id) AS tracks
FROM v GROUP BY user_id, visit
"""
