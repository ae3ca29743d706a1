"""Fraud and risk: the flagged fraud-cluster cohort against legitimate listeners.

A play is ``Fraud`` when its user id belongs to a users row with ``is_fraud_cluster``
true; plays of unflagged, null-flag and unknown users are ``Legitimate``.  Reports reduce
plays to per-user partial rows before joining the flag, so the join to the growing users
table moves one row per listener (and key), never the raw plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import year_month
from soundcheck.operators.buckets import histogram_bin
from soundcheck.operators.joins import mark_join
from soundcheck.operators.reshape import domain_frame
from soundcheck.operators.topk import top_k_per_group
from soundcheck.plans.base import (
    cohort_label,
    div,
    final_measures,
    fraud_user_ids,
    measured_plays,
    money,
    report,
    rows,
    summed_measures,
)
from soundcheck.sources.catalog import Catalog

COHORTS = ("Fraud", "Legitimate")


def flag_fraud(df: DataFrame, t: Catalog, flag: str = "is_fraud") -> DataFrame:
    """Add a boolean: the row's user id is a flagged users row."""
    return mark_join(df, fraud_user_ids(t), "user_id", flag)


@report
def fraud_kpis(t: Catalog) -> DataFrame:
    """Size, play share, revenue share and listen length of the fraud cohort against legitimate listeners."""
    per_user = flag_fraud(measured_plays(t).groupBy("user_id").agg(*summed_measures()), t)
    f = F.col("is_fraud")
    users = t.users.agg(rows().alias("n"), F.count_if(F.col("is_fraud_cluster")).alias("fraud"))
    n_users, fraud_users = users.select("n").scalar(), users.select("fraud").scalar()
    agg = per_user.agg(
        F.coalesce(F.sum(F.when(f, F.col("_n"))), F.lit(0)).cast("long").alias("fraud_sessions"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_all"),
        F.sum(F.when(f, F.col("_rev"))).alias("_frev"),
        F.sum("_rev").alias("_rev"),
        div(F.sum(F.when(f, F.col("_ls"))), F.sum(F.when(f, F.col("_ln")))).alias("fraud_avg_listen"),
        div(F.sum(F.when(~f, F.col("_ls"))), F.sum(F.when(~f, F.col("_ln")))).alias("legit_avg_listen"),
    )
    return agg.select(
        fraud_users.alias("fraud_users"),
        div(fraud_users, n_users).alias("user_share"),
        "fraud_sessions",
        div(F.col("fraud_sessions"), F.col("_all")).alias("session_share"),
        div(F.coalesce(F.col("_frev"), F.lit(0)), F.coalesce(F.col("_rev"), F.lit(0))).alias("revenue_share"),
        "fraud_avg_listen",
        "legit_avg_listen",
    )


_FLAGGED = "(SELECT DISTINCT user_id FROM users WHERE is_fraud_cluster)"

FRAUD_KPIS_SQL = f"""
WITH p AS (SELECT s.*, f.user_id IS NOT NULL AS is_fraud FROM listening_sessions s
           LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id),
u AS (SELECT count(*) AS n, count(*) FILTER (WHERE is_fraud_cluster) AS fraud FROM users),
a AS (SELECT count(*) FILTER (WHERE is_fraud) AS fs, count(*) AS n_all,
             coalesce(sum(estimated_revenue_usd) FILTER (WHERE is_fraud), 0)::DOUBLE AS frev,
             coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS rev,
             avg(listen_seconds) FILTER (WHERE is_fraud) AS fl, avg(listen_seconds) FILTER (WHERE NOT is_fraud) AS ll
      FROM p)
SELECT u.fraud::BIGINT AS fraud_users, CASE WHEN u.n = 0 THEN NULL ELSE u.fraud::DOUBLE / u.n END AS user_share,
       a.fs::BIGINT AS fraud_sessions, CASE WHEN a.n_all = 0 THEN NULL ELSE a.fs::DOUBLE / a.n_all END AS session_share,
       CASE WHEN a.rev = 0 THEN NULL ELSE a.frev / a.rev END AS revenue_share,
       a.fl AS fraud_avg_listen, a.ll AS legit_avg_listen
FROM u, a
"""


@report
def fraud_monthly(t: Catalog) -> DataFrame:
    """Monthly plays of the fraud cohort and of legitimate listeners; no zero rows added."""
    per_user = (
        measured_plays(t).where(F.col("listen_start_ts").isNotNull())
        .groupBy("user_id", year_month("listen_start_ts").alias("year_month"))
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        flag_fraud(per_user, t)
        .groupBy("year_month", cohort_label(F.col("is_fraud")).alias("cohort"))
        .agg(F.sum("_n").cast("long").alias("sessions"))
        .orderBy("year_month", "cohort")
    )


FRAUD_MONTHLY_SQL = f"""
SELECT strftime(s.listen_start_ts, '%Y-%m') AS year_month,
       CASE WHEN f.user_id IS NOT NULL THEN 'Fraud' ELSE 'Legitimate' END AS cohort, count(*)::BIGINT AS sessions
FROM listening_sessions s LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id
WHERE s.listen_start_ts IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""


@report
def fraud_by_tier(t: Catalog) -> DataFrame:
    """Plays per play-time tier for each cohort, all Fraud rows first, each by tier."""
    per_user = (
        measured_plays(t).where(F.col("subscription_tier").isNotNull())
        .groupBy("user_id", F.col("subscription_tier").alias("tier"))
        .agg(F.sum("_n").alias("_n"))
    )
    return (
        flag_fraud(per_user, t)
        .groupBy("tier", cohort_label(F.col("is_fraud")).alias("cohort"))
        .agg(F.sum("_n").cast("long").alias("sessions"))
        .orderBy("cohort", "tier")
    )


FRAUD_BY_TIER_SQL = f"""
SELECT s.subscription_tier AS tier, CASE WHEN f.user_id IS NOT NULL THEN 'Fraud' ELSE 'Legitimate' END AS cohort,
       count(*)::BIGINT AS sessions
FROM listening_sessions s LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id
WHERE s.subscription_tier IS NOT NULL GROUP BY 1, 2 ORDER BY 2, 1
"""


@report
def fraud_behaviour_profile(t: Catalog) -> DataFrame:
    """Per cohort: users, plays, plays per user, listen length, skip rate, revenue and revenue share.

    Users count users rows: flagged ones are Fraud, all others (false or null) Legitimate.
    """
    per_user = flag_fraud(measured_plays(t).groupBy("user_id").agg(*summed_measures()), t)
    plays = per_user.groupBy(cohort_label(F.col("is_fraud")).alias("cohort")).agg(
        *final_measures("sessions", "avg_listen", "skip_rate", "revenue")
    )
    users = t.users.groupBy(
        cohort_label(F.coalesce(F.col("is_fraud_cluster"), F.lit(False))).alias("cohort")
    ).agg(rows().alias("users"))
    cohorts = domain_frame(t.spark, "cohort", COHORTS)
    joined = cohorts.join(users, "cohort", "left").join(plays, "cohort", "left")
    everything = Window.partitionBy()
    n_users = F.coalesce(F.col("users"), F.lit(0)).cast("long")
    n_plays = F.coalesce(F.col("sessions"), F.lit(0)).cast("long")
    rev = F.coalesce(F.col("revenue"), F.lit(0.0))
    return joined.select(
        "cohort",
        n_users.alias("users"),
        n_plays.alias("sessions"),
        div(n_plays, n_users).alias("sessions_per_user"),
        "avg_listen",
        "skip_rate",
        rev.alias("revenue"),
        div(rev, F.sum(rev).over(everything)).alias("revenue_share"),
    ).orderBy("cohort")


FRAUD_BEHAVIOUR_PROFILE_SQL = f"""
WITH p AS (SELECT s.*, CASE WHEN f.user_id IS NOT NULL THEN 'Fraud' ELSE 'Legitimate' END AS cohort
           FROM listening_sessions s LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id),
c AS (SELECT * FROM (VALUES ('Fraud'), ('Legitimate')) v(cohort)),
u AS (SELECT CASE WHEN is_fraud_cluster THEN 'Fraud' ELSE 'Legitimate' END AS cohort, count(*) AS users
      FROM users GROUP BY 1),
a AS (SELECT cohort, count(*) AS sessions, avg(listen_seconds) AS avg_listen, avg(skipped::INT) AS skip_rate,
             coalesce(sum(estimated_revenue_usd), 0)::DOUBLE AS revenue FROM p GROUP BY 1),
j AS (SELECT c.cohort, coalesce(u.users, 0)::BIGINT AS users, coalesce(a.sessions, 0)::BIGINT AS sessions,
             a.avg_listen, a.skip_rate, coalesce(a.revenue, 0.0) AS revenue
      FROM c LEFT JOIN u USING (cohort) LEFT JOIN a USING (cohort))
SELECT cohort, users, sessions, CASE WHEN users = 0 THEN NULL ELSE sessions::DOUBLE / users END AS sessions_per_user,
       avg_listen, skip_rate, revenue,
       CASE WHEN sum(revenue) OVER () = 0 THEN NULL ELSE revenue / sum(revenue) OVER () END AS revenue_share
FROM j ORDER BY 1
"""


@report
def royalty_eligibility(t: Catalog, min_seconds: float = 30) -> DataFrame:
    """Plays and revenue by royalty status: ``flagged`` account, ``under_minimum`` listen
    (null or below ``min_seconds``), else ``eligible``; the first matching status wins."""
    short = F.col("listen_seconds").isNull() | (F.col("listen_seconds") < F.lit(min_seconds))
    per_user = t.sessions.groupBy("user_id", short.alias("_short")).agg(
        rows().alias("_n"), F.sum("estimated_revenue_usd").alias("_rev")
    )
    status = (
        F.when(F.col("is_fraud"), F.lit("flagged"))
        .when(F.col("_short"), F.lit("under_minimum"))
        .otherwise(F.lit("eligible"))
    )
    return (
        flag_fraud(per_user, t)
        .groupBy(status.alias("status"))
        .agg(F.sum("_n").cast("long").alias("sessions"), money("_rev").alias("revenue"))
        .orderBy("status")
    )


ROYALTY_ELIGIBILITY_SQL = f"""
SELECT CASE WHEN f.user_id IS NOT NULL THEN 'flagged'
            WHEN s.listen_seconds IS NULL OR s.listen_seconds < 30 THEN 'under_minimum' ELSE 'eligible' END AS status,
       count(*)::BIGINT AS sessions, coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue
FROM listening_sessions s LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id GROUP BY 1 ORDER BY 1
"""


def _listen_range(t: Catalog):
    lo = measured_plays(t).agg(F.min("_shortest")).scalar()
    hi = measured_plays(t).agg(F.max("_longest")).scalar()
    return lo, hi


def _bin_edges(df: DataFrame, lo, hi, bins: int) -> DataFrame:
    w = (hi - lo) / F.lit(float(bins))
    return df.select(
        "cohort", "bin",
        (lo + (F.col("bin") - 1).cast("double") * w).alias("bin_start"),
        (lo + F.col("bin").cast("double") * w).alias("bin_end"),
        "sessions",
    ).orderBy("cohort", "bin")


@report
def listen_duration_histogram(t: Catalog, bins: int = 40) -> DataFrame:
    """Full-data histogram of listen length in ``bins`` equal bins, per cohort.

    The range is the minimum and maximum over all plays of both cohorts.  Plays are
    binned and counted per user first, then the per-user counts are flagged.
    """
    lo, hi = _listen_range(t)
    per_user = (
        t.sessions.where(F.col("listen_seconds").isNotNull())
        .groupBy("user_id", histogram_bin(F.col("listen_seconds"), lo, hi, bins).alias("bin"))
        .agg(rows().alias("_n"))
    )
    counts = (
        flag_fraud(per_user, t)
        .groupBy(cohort_label(F.col("is_fraud")).alias("cohort"), "bin")
        .agg(F.sum("_n").cast("long").alias("sessions"))
    )
    return _bin_edges(counts, lo, hi, bins)


LISTEN_DURATION_HISTOGRAM_SQL = f"""
WITH r AS (SELECT min(listen_seconds) AS lo, max(listen_seconds) AS hi FROM listening_sessions),
p AS (SELECT CASE WHEN f.user_id IS NOT NULL THEN 'Fraud' ELSE 'Legitimate' END AS cohort,
             CASE WHEN r.hi = r.lo THEN 1
                  ELSE least(floor((s.listen_seconds - r.lo) / ((r.hi - r.lo) / 40.0)) + 1, 40) END::INT AS bin
      FROM listening_sessions s LEFT JOIN {_FLAGGED} f ON f.user_id = s.user_id, r
      WHERE s.listen_seconds IS NOT NULL)
SELECT cohort, bin, r.lo + (bin - 1)::DOUBLE * ((r.hi - r.lo) / 40.0) AS bin_start,
       r.lo + bin::DOUBLE * ((r.hi - r.lo) / 40.0) AS bin_end, count(*)::BIGINT AS sessions
FROM p, r GROUP BY cohort, bin, r.lo, r.hi ORDER BY 1, 2
"""


@report
def listen_duration_distribution(t: Catalog, n: int = 5000, bins: int = 40, seed: int = 42) -> DataFrame:
    """Histogram of listen length over a uniform random sample of up to ``n`` plays per cohort.

    Each cohort's sample is the ``n`` plays with the smallest seeded hash, so the result is
    reproducible.  Bins span the full range of both cohorts, as in :func:`listen_duration_histogram`.

    Cohort sizes, known from counts per listener, tell how small a hash must be to come into
    question.  Plays above that bound, set for over twice the rows needed, are left out before
    the join with users and the ranking.
    """
    lo, hi = _listen_range(t)
    valued = t.sessions.where(F.col("listen_seconds").isNotNull())
    sizes = flag_fraud(valued.groupBy("user_id").agg(rows().alias("_n")), t).agg(
        F.sum(F.when(F.col("is_fraud"), F.col("_n"))).alias("fraud"),
        F.sum(F.when(~F.col("is_fraud"), F.col("_n"))).alias("legitimate"),
    )
    wanted = F.lit(2.0 * n + 100)
    fraud_share = F.coalesce(F.try_divide(wanted, sizes.select("fraud").scalar()), F.lit(0.0))
    legitimate_share = F.coalesce(F.try_divide(wanted, sizes.select("legitimate").scalar()), F.lit(0.0))
    key = ["session_id", "listen_seconds", "skipped", "user_id", "listen_start_ts"]
    # The hash as a number from 0 to 1.
    place = F.xxhash64(F.lit(seed), *key).cast("double") / F.lit(2.0**64) + F.lit(0.5)
    near = valued.select(*key, place.alias("_place")).where(F.col("_place") <= F.greatest(fraud_share, legitimate_share))
    candidates = flag_fraud(near, t).where(
        F.col("_place") <= F.when(F.col("is_fraud"), fraud_share).otherwise(legitimate_share)
    )
    labelled = candidates.withColumn("cohort", cohort_label(F.col("is_fraud")))
    samples = top_k_per_group(labelled, ["cohort"], [F.col("_place"), *[F.col(k) for k in key]], n)
    counts = (
        samples.groupBy("cohort", histogram_bin(F.col("listen_seconds"), lo, hi, bins).alias("bin"))
        .agg(rows().alias("sessions"))
    )
    return _bin_edges(counts, lo, hi, bins)


def fraud_sessions(t: Catalog) -> DataFrame:
    """Plays of users flagged as a suspected fraud cluster, rows unchanged."""
    plays = t.sessions
    return plays.join(fraud_user_ids(t).distinct(), "user_id", "left_semi").select(*plays.columns)


def legitimate_sessions(t: Catalog) -> DataFrame:
    """Every other play: unflagged, null-flag and unknown users, rows unchanged."""
    plays = t.sessions
    return plays.join(fraud_user_ids(t).distinct(), "user_id", "left_anti").select(*plays.columns)
