"""Accounts that play more tracks at the same time than their plan allows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.plans.base import report
from soundcheck.sources.catalog import Catalog


@report
def concurrent_play_violations(t: Catalog) -> DataFrame:
    """Per account with a violation: violating plays, the most tracks at once and the first start.

    A play runs from its start up to, not including, start plus length.  It is a violation when
    more different plays of the account run at its start, itself included, than the plan named
    by its tier allows.  Copies of a play count once; an unknown tier sets no limit.

    Plays are cut at midnight, so that an account's days are counted apart and a busy account is
    spread over many tasks.  Most plays run alone, and one at once is within the plan: they are left
    out early.  For the others a running total of a day's starts and ends gives the number of
    plays at every moment, without pairing plays.
    """
    ts, day = F.col("listen_start_ts"), F.col("_day")
    stop = ts + F.make_dt_interval(secs=F.col("listen_seconds").cast("decimal(18,6)"))
    microsecond = F.make_dt_interval(secs=F.lit(0.000001).cast("decimal(18,6)"))
    midnight = day.cast("timestamp_ntz")
    limits = F.broadcast(t.plans.groupBy(F.col("plan_name").alias("subscription_tier")).agg(F.max("max_accounts").alias("_allowed")))
    parts = (
        t.sessions.join(limits, "subscription_tier", "left").where(ts.isNotNull() & (F.col("listen_seconds") > 0))
        .select("user_id", "session_id", "_allowed", ts.alias("_start"), stop.alias("_stop"))
        .where(F.col("_stop") > F.col("_start"))
        .select("*", F.explode(F.sequence(F.to_date("_start"), F.to_date(F.col("_stop") - microsecond))).alias("_day"))
        .select(
            "user_id", "session_id", "_allowed", "_day", "_start",
            F.greatest("_start", midnight).alias("_from"),
            F.least("_stop", F.date_add(day, 1).cast("timestamp_ntz")).alias("_to"),
        )
    )
    in_order = Window.partitionBy("user_id", "_day").orderBy("_from")
    before = F.max("_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    in_company = F.coalesce(before > F.col("_from"), F.lit(False)) | F.coalesce(F.lead("_from").over(in_order) < F.col("_to"), F.lit(False))
    parts = parts.withColumn("_kept", in_company | F.coalesce(F.col("_allowed") < 1, F.lit(False))).where("_kept").drop("_kept").distinct()
    # Versions of one play may overlap: each adds only the time that those before it left open.
    earlier = (
        Window.partitionBy("user_id", "_day", "session_id").orderBy("_from", "_to", "_start", "_allowed")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opened = F.greatest(F.col("_from"), F.max("_to").over(earlier))

    def moment(at: str, change: int, play: bool = False):
        return F.struct(
            F.col(at).alias("_at"), F.lit(change).alias("_change"),
            F.when(F.lit(play), F.col("session_id")).alias("session_id"),
            F.when(F.lit(play), F.col("_allowed")).alias("_allowed"),
        )

    adds = F.when(F.col("_opened") < F.col("_to"), F.array(moment("_opened", 1), moment("_to", -1)))
    starts = F.when(F.col("_start") == F.col("_from"), F.array(moment("_start", 0, play=True)))
    nothing = F.array().cast("array<struct<_at:timestamp_ntz,_change:int,session_id:string,_allowed:int>>")
    moments = (
        parts.withColumn("_opened", opened)
        .select("user_id", "_day", F.explode(F.concat(F.coalesce(adds, nothing), F.coalesce(starts, nothing))).alias("_m"))
        .select("user_id", "_day", "_m.*")
    )
    so_far = Window.partitionBy("user_id", "_day").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        moments.withColumn("_running", F.sum("_change").over(so_far))
        .where(F.col("session_id").isNotNull())
        .where(F.col("_running") > F.col("_allowed"))
        .groupBy("user_id")
        .agg(
            F.count_distinct("session_id").alias("violations"),
            F.max("_running").cast("long").alias("peak"),
            F.min("_at").alias("first_violation_ts"),
        )
    )


CONCURRENT_PLAY_VIOLATIONS_SQL = """
WITH p AS (SELECT user_id, session_id, subscription_tier AS tier, listen_start_ts AS s,
                  listen_start_ts + to_microseconds(round(listen_seconds * 1000000)::BIGINT) AS e
           FROM listening_sessions WHERE listen_start_ts IS NOT NULL AND listen_seconds > 0),
q AS (SELECT DISTINCT user_id, session_id, tier, s FROM p),
c AS (SELECT q.user_id, q.session_id, q.tier, q.s, count(DISTINCT p.session_id) AS n
      FROM q JOIN p ON p.user_id = q.user_id AND p.s <= q.s AND q.s < p.e GROUP BY 1, 2, 3, 4),
l AS (SELECT plan_name AS tier, max(max_accounts) AS allowed FROM plans GROUP BY 1)
SELECT user_id, count(DISTINCT session_id) AS violations, max(n) AS peak, min(s) AS first_violation_ts
FROM c JOIN l USING (tier) WHERE n > allowed GROUP BY 1
"""
