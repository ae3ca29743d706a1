"""Visits: stretches of a listener's plays without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Minutes between the starts of two plays from which on the later one begins a new visit.
PAUSE_MINUTES = 30


def listening_visits(plays: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """One row per visit: ``user_id``, ``visit_start``, ``last_play_start``, and the different ``plays`` and ``tracks`` in it.

    Each week of a listener is looked at apart, so the plays of a very busy account are spread over many
    tasks, and plays travel once: a visit is counted where its week lies.  Only plays of visits so near to a week's
    edge that they may go on beyond it travel again, to be put together.  Repeated rows change nothing.
    """
    ts, pause = F.col("listen_start_ts"), F.make_dt_interval(mins=F.lit(pause_minutes))
    week = Window.partitionBy("user_id", "_week")
    in_order = week.orderBy("listen_start_ts")
    opens = F.when(F.coalesce(ts >= F.lag(ts).over(in_order) + pause, F.lit(True)), ts)
    timed = (
        plays.where(ts.isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "session_id", "track_id", "listen_start_ts", F.trunc(F.to_date(ts), "week").cast("timestamp_ntz").alias("_week"))
        .where(F.col("_week").isNotNull())  # said here, all parts below share one shuffle of the plays
        .withColumn("_opens", opens)
        .withColumn("visit_start", F.max("_opens").over(in_order))
        .withColumns({"_last_start": F.max("visit_start").over(week), "_last_play": F.max(ts).over(week)})
    )
    # Only the last visit of a week can end less than a pause before the next.
    next_week = F.col("_week") + F.make_dt_interval(days=F.lit(7))
    at_end = (F.col("visit_start") == F.col("_last_start")) & (F.col("_last_play") > next_week - pause)
    at_edge = (F.col("visit_start") < F.col("_week") + pause) | at_end
    return _counted_visits(timed.where(~at_edge)).union(_joined_visits(timed.where(at_edge), pause))


def _counted_visits(plays: DataFrame) -> DataFrame:
    """Visits that lie within a week, from their ``plays``."""
    visit = Window.partitionBy("user_id", "_week", "visit_start")

    def is_new(column: str) -> Column:
        """1 where the column's value is the first of its kind in the visit."""
        value = F.col(column)
        return F.when(~value.eqNullSafe(F.lag(value).over(visit.orderBy(value))), 1).otherwise(0) * value.isNotNull().cast("int")

    return (
        plays.withColumn("tracks", is_new("track_id"))
        .withColumn("plays", is_new("session_id"))
        .withColumn("_row", F.row_number().over(visit.orderBy("session_id")))
        .withColumns({"last_play_start": F.max("listen_start_ts").over(visit), "plays": F.sum("plays").over(visit), "tracks": F.sum("tracks").over(visit)})
        .where(F.col("_row") == 1)
        .select("user_id", "visit_start", "last_play_start", "plays", "tracks")
    )


def _joined_visits(plays: DataFrame, pause: Column) -> DataFrame:
    """Visits from ``plays`` that know the part of a visit they are in: parts without a pause between them are one."""
    part = Window.partitionBy("user_id", "_week", "visit_start")
    parts = (
        plays.withColumn("last_play_start", F.max("listen_start_ts").over(part))
        # One row of each part; found by play and track, it comes out of the same shuffle as the plays below.
        .withColumn("_row", F.row_number().over(part.orderBy("session_id", "track_id")))
        .where(F.col("_row") == 1)
    )
    in_order = Window.partitionBy("user_id").orderBy("visit_start")
    start = F.col("visit_start")
    opens = F.when(F.coalesce(start >= F.lag("last_play_start").over(in_order) + pause, F.lit(True)), start)
    joined = parts.withColumn("_opens", opens).select("user_id", "visit_start", F.max("_opens").over(in_order).alias("_begun"))
    return (
        plays.join(joined, ["user_id", "visit_start"])
        .groupBy("user_id", F.col("_begun").alias("visit_start"))
        .agg(F.max("listen_start_ts").alias("last_play_start"), F.count_distinct("session_id").alias("plays"), F.count_distinct("track_id").alias("tracks"))
    )
