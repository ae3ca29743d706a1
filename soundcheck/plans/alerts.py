"""Early-warning alerts: weekly play drops, skip spikes, stagnating Free listeners and
weekly churn warnings.

Plays are first reduced to one row per user and week (or day); windows then run per
user over those rows, bounded by the number of weeks (days) in the data, whatever the
number of plays.  Only active weeks and the silent week after each matter, so no other
weeks get a row.  Thresholds compare integers, so boundaries are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import map_values, week_start
from soundcheck.operators.reshape import union_tagged
from soundcheck.plans.base import report, rows
from soundcheck.plans.segments import free_upgraders
from soundcheck.sources.catalog import Catalog


def weekly_plays(t: Catalog) -> DataFrame:
    """One row per user and week (its Monday) with plays, and one with zeros for a silent week that
    follows an active one, up to the last week whose Sunday is on or before the latest play
    date; plays, non-null skip flags and skips per week."""
    plays = t.sessions.where(F.col("listen_start_ts").isNotNull())
    weekly = plays.groupBy("user_id", week_start("listen_start_ts").alias("week_start")).agg(
        rows().alias("sessions"),
        F.count("skipped").alias("_flagged"),
        F.count_if(F.col("skipped")).alias("_skips"),
    )
    last_date = plays.agg(F.max(F.to_date("listen_start_ts"))).scalar()
    following = F.date_add("week_start", 7)
    next_active = F.lead("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    counts = ("sessions", "_flagged", "_skips")
    active = F.struct("week_start", *counts)
    silent = F.struct(following.alias("week_start"), *[F.lit(0).cast("long").alias(c) for c in counts])
    return (
        weekly.withColumn("_next", next_active)
        .select("user_id", F.explode(F.when(F.col("_next") == following, F.array(active)).otherwise(F.array(active, silent))).alias("_week"))
        .select("user_id", "_week.*")
        .where(F.col("week_start") <= week_start(F.date_sub(last_date, 6)))
    )


def _weeks_before(column: str, weeks: int) -> Column:
    """``column`` of the user's row exactly ``weeks`` earlier; null when there is none."""
    order = Window.partitionBy("user_id").orderBy("week_start")
    there = F.lag("week_start", weeks).over(order) == F.date_sub("week_start", 7 * weeks)
    return F.when(there, F.lag(column, weeks).over(order))


@report
def session_drop_alerts(t: Catalog, drop_pct: int = 30, weeks: int = 2) -> DataFrame:
    """User-weeks ending ``weeks`` consecutive week-on-week falls in plays of at least
    ``drop_pct`` percent, each fall from a non-zero week."""
    keep = 100 - drop_pct
    g = weekly_plays(t)
    lags = {k: _weeks_before("sessions", k) for k in range(1, weeks + 1)}
    g = g.select("user_id", "week_start", "sessions", *[c.alias(f"_lag{k}") for k, c in lags.items()])
    cond = None
    chain = ["sessions"] + [f"_lag{k}" for k in range(1, weeks + 1)]
    for newer, older in zip(chain[:-1], chain[1:]):
        step = (F.col(older) > 0) & (F.col(newer) * 100 <= F.col(older) * keep)
        cond = step if cond is None else cond & step
    out = g.where(cond).select(
        "user_id", "week_start", F.col("sessions").cast("long").alias("sessions"),
        F.col("_lag1").cast("long").alias("prev_sessions"),
        F.col("_lag2").cast("long").alias("prev2_sessions") if weeks >= 2 else F.lit(None).cast("long").alias("prev2_sessions"),
    )
    return out


_WEEK_GRID_SQL = """
pl AS (SELECT user_id, listen_start_ts, skipped, CAST(date_trunc('week', listen_start_ts) AS DATE) AS wk
       FROM listening_sessions WHERE listen_start_ts IS NOT NULL),
wk AS (SELECT user_id, wk, count(*) AS n, count(skipped) AS f, count(*) FILTER (WHERE skipped) AS sk
       FROM pl GROUP BY 1, 2),
lw AS (SELECT CAST(date_trunc('week', max(CAST(listen_start_ts AS DATE)) - INTERVAL 6 DAY) AS DATE) AS last_wk FROM pl),
sp AS (SELECT user_id, min(wk) AS first_wk FROM wk GROUP BY 1),
gr AS (SELECT sp.user_id, CAST(unnest(generate_series(sp.first_wk, lw.last_wk, INTERVAL 7 DAY)) AS DATE) AS wk
       FROM sp, lw WHERE sp.first_wk <= lw.last_wk),
g AS (SELECT gr.user_id, gr.wk, coalesce(wk.n, 0) AS n, coalesce(wk.f, 0) AS f, coalesce(wk.sk, 0) AS sk
      FROM gr LEFT JOIN wk USING (user_id, wk))
"""

SESSION_DROP_ALERTS_SQL = f"""
WITH {_WEEK_GRID_SQL},
l AS (SELECT *, lag(n, 1) OVER (PARTITION BY user_id ORDER BY wk) AS p1,
                lag(n, 2) OVER (PARTITION BY user_id ORDER BY wk) AS p2 FROM g)
SELECT user_id, wk AS week_start, n::BIGINT AS sessions, p1::BIGINT AS prev_sessions, p2::BIGINT AS prev2_sessions
FROM l WHERE p2 > 0 AND p1 > 0 AND 100 * p1 <= 70 * p2 AND 100 * n <= 70 * p1 ORDER BY 1, 2
"""


@report
def weekly_churn_warnings(t: Catalog, skip_pp: int = 5, drop_pct: int = 30) -> DataFrame:
    """User-weeks where the skip rate rose by more than ``skip_pp`` points, or plays fell by
    more than ``drop_pct`` percent, on the week before."""
    g = weekly_plays(t).select(
        "*",
        _weeks_before("sessions", 1).alias("prev_sessions"),
        _weeks_before("_flagged", 1).alias("_pf"),
        _weeks_before("_skips", 1).alias("_ps"),
    )
    # skips/flagged - prev_skips/prev_flagged > skip_pp / 100, cross-multiplied in integers.
    skip_rise = (
        (F.col("_flagged") > 0)
        & (F.col("_pf") > 0)
        & (
            (F.col("_skips") * F.col("_pf") - F.col("_ps") * F.col("_flagged")) * 100
            > F.col("_flagged") * F.col("_pf") * skip_pp
        )
    )
    volume_drop = (F.col("prev_sessions") > 0) & (
        F.col("sessions") * 100 < F.col("prev_sessions") * (100 - drop_pct)
    )
    flagged = g.where(F.col("prev_sessions").isNotNull()).select(
        "user_id",
        "week_start",
        F.col("sessions").cast("long").alias("sessions"),
        F.col("prev_sessions").cast("long").alias("prev_sessions"),
        F.try_divide(F.col("_skips").cast("double"), F.col("_flagged").cast("double")).alias("skip_rate"),
        F.try_divide(F.col("_ps").cast("double"), F.col("_pf").cast("double")).alias("prev_skip_rate"),
        F.coalesce(volume_drop, F.lit(False)).alias("volume_drop"),
        F.coalesce(skip_rise, F.lit(False)).alias("skip_rise"),
    )
    return flagged.where(F.col("volume_drop") | F.col("skip_rise"))


WEEKLY_CHURN_WARNINGS_SQL = f"""
WITH {_WEEK_GRID_SQL},
l AS (SELECT *, lag(n) OVER w AS pn, lag(f) OVER w AS pf, lag(sk) OVER w AS ps FROM g
      WINDOW w AS (PARTITION BY user_id ORDER BY wk)),
x AS (SELECT user_id, wk AS week_start, n::BIGINT AS sessions, pn::BIGINT AS prev_sessions,
             CASE WHEN f > 0 THEN sk::DOUBLE / f END AS skip_rate, CASE WHEN pf > 0 THEN ps::DOUBLE / pf END AS prev_skip_rate,
             coalesce(pn > 0 AND 100 * n < 70 * pn, false) AS volume_drop,
             coalesce(f > 0 AND pf > 0 AND (sk * pf - ps * f) * 100 > 5 * f * pf, false) AS skip_rise
      FROM l WHERE pn IS NOT NULL)
SELECT * FROM x WHERE volume_drop OR skip_rise ORDER BY 1, 2
"""


@report
def skip_spike_alerts(t: Catalog, days: int = 7, threshold_pct: int = 25) -> DataFrame:
    """Active user-days whose trailing ``days``-day skip share (that day and the ones before)
    exceeds ``threshold_pct`` percent; a null skip flag counts as not skipped."""
    daily = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy("user_id", F.to_date("listen_start_ts").alias("day"))
        .agg(rows().alias("_n"), F.count_if(F.col("skipped")).alias("_s"))
        .withColumn("_dn", F.unix_date("day"))
    )
    trailing = Window.partitionBy("user_id").orderBy("_dn").rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "user_id", "day",
        F.sum("_n").over(trailing).cast("long").alias("sessions_7d"),
        F.sum("_s").over(trailing).cast("long").alias("skips_7d"),
    )
    return rolled.where(F.col("skips_7d") * 100 > F.col("sessions_7d") * threshold_pct)


SKIP_SPIKE_ALERTS_SQL = """
WITH d AS (SELECT user_id, CAST(listen_start_ts AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE skipped) AS s
           FROM listening_sessions WHERE listen_start_ts IS NOT NULL GROUP BY 1, 2),
r AS (SELECT user_id, day,
             sum(n) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS n7,
             sum(s) OVER (PARTITION BY user_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS s7
      FROM d)
SELECT user_id, day, n7::BIGINT AS sessions_7d, s7::BIGINT AS skips_7d FROM r WHERE 100 * s7 > 25 * n7 ORDER BY 1, 2
"""


@report
def free_stagnation_alerts(t: Catalog, min_sessions: int = 50, days: int = 90, as_of=None) -> DataFrame:
    """Free-profile users with at least ``min_sessions`` plays (any tier), a first play at
    least ``days`` before ``as_of`` and no upgrade from Free in the ``days`` before it.

    ``as_of`` defaults to the latest play start in the data, never the clock.
    """
    ts = F.col("listen_start_ts")
    if as_of is None:
        as_of = t.sessions.agg(F.max(ts)).scalar()
    else:
        as_of = F.lit(as_of).cast("timestamp_ntz")
    since = as_of - F.make_dt_interval(days=F.lit(days))
    per_user = t.sessions.groupBy("user_id").agg(rows().alias("sessions"), F.min(ts).alias("first_play_ts"))
    free_users = t.users.where(F.col("subscription_tier") == "Free").select("user_id")
    recent_upgrades = free_upgraders(t, since, as_of)
    return (
        per_user.where((F.col("sessions") >= min_sessions) & (F.col("first_play_ts") <= since))
        .join(free_users, "user_id", "left_semi")
        .join(recent_upgrades, "user_id", "left_anti")
    )


FREE_STAGNATION_ALERTS_SQL = """
WITH a AS (SELECT max(listen_start_ts) AS as_of FROM listening_sessions),
p AS (SELECT user_id, count(*)::BIGINT AS sessions, min(listen_start_ts) AS first_play_ts FROM listening_sessions GROUP BY 1)
SELECT p.user_id, p.sessions, p.first_play_ts FROM p, a
WHERE p.sessions >= 50 AND p.first_play_ts <= a.as_of - INTERVAL 90 DAY
  AND p.user_id IN (SELECT user_id FROM users WHERE subscription_tier = 'Free')
  AND p.user_id NOT IN (SELECT user_id FROM subscription_events WHERE event_type = 'upgrade' AND from_tier = 'Free'
                        AND user_id IS NOT NULL AND event_ts > a.as_of - INTERVAL 90 DAY AND event_ts <= a.as_of)
ORDER BY 1
"""


# What the campaign team does about each warning.
CAMPAIGN_ACTIONS = {
    "session_drop": 'Push personalised "We miss you" playlist',
    "skip_spike": "Refresh recommendation engine seed tracks",
    "free_stagnation": "Targeted discount trial (1-month 50% off Premium)",
}


@report
def churn_intervention_list(t: Catalog) -> DataFrame:
    """Every listener to whom an early-warning rule applies at the end of the data, with the action to take.

    * ``session_drop``: an alert for the last full week
    * ``skip_spike``: over a quarter of the plays of the last seven dates were skipped
    * ``free_stagnation``: the alert of that name

    The first two read only the plays of the last weeks.
    """
    ts = F.col("listen_start_ts")
    last_date = t.sessions.agg(F.max(F.to_date(ts))).scalar()
    last_week = week_start(F.date_sub(last_date, 6))
    recent = t.sessions.where(ts >= F.date_sub(last_week, 14).cast("timestamp_ntz"))
    drops = session_drop_alerts(Catalog.from_frames(t.spark, {"listening_sessions": recent})).where(
        F.col("week_start") == last_week
    )
    spikes = (
        t.sessions.where(ts >= F.date_sub(last_date, 6).cast("timestamp_ntz"))
        .groupBy("user_id")
        .agg(rows().alias("_n"), F.count_if(F.col("skipped")).alias("_skips"))
        .where(F.col("_skips") * 100 > F.col("_n") * 25)
    )
    listeners = {"session_drop": drops, "skip_spike": spikes, "free_stagnation": free_stagnation_alerts(t)}
    tagged = union_tagged({rule: found.select("user_id") for rule, found in listeners.items()}, "rule")
    return tagged.withColumn("action", map_values("rule", CAMPAIGN_ACTIONS))


CHURN_INTERVENTION_LIST_SQL = f"""
WITH d AS (SELECT max(CAST(listen_start_ts AS DATE)) AS d FROM listening_sessions),
w AS ({SESSION_DROP_ALERTS_SQL}),
f AS ({FREE_STAGNATION_ALERTS_SQL}),
s AS (SELECT user_id FROM listening_sessions, d WHERE CAST(listen_start_ts AS DATE) BETWEEN d.d - 6 AND d.d
      GROUP BY 1 HAVING 100 * count(*) FILTER (WHERE skipped) > 25 * count(*))
SELECT user_id, 'session_drop' AS rule, '{CAMPAIGN_ACTIONS["session_drop"]}' AS action FROM w, d
WHERE week_start = CAST(date_trunc('week', d.d - 6) AS DATE)
UNION ALL SELECT user_id, 'skip_spike', '{CAMPAIGN_ACTIONS["skip_spike"]}' FROM s
UNION ALL SELECT user_id, 'free_stagnation', '{CAMPAIGN_ACTIONS["free_stagnation"]}' FROM f
"""
