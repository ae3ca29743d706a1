"""User segments: age groups, profile tiers, tier statistics and free-to-paid conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.functions.columns import bucket_order, bucketize, round_even
from soundcheck.operators.buckets import quantile_bucket
from soundcheck.operators.joins import mark_join
from soundcheck.operators.reshape import dense_grid
from soundcheck.operators.windows import over_index, share_of_total
from soundcheck.plans.base import div, final_measures, measured_plays, report, rows, summed_measures
from soundcheck.sources.catalog import Catalog

# Right-closed age bins (0,25], (25,35], (35,45], (45,55], (55,100] and their labels.
AGE_EDGES = (0, 25, 35, 45, 55, 100)
AGE_LABELS = ("<25", "25-34", "35-44", "45-54", "55+")
QUARTILE_LABELS = ("Q1 Low", "Q2 Mid-Low", "Q3 Mid-High", "Q4 Heavy")


def age_group(c="age"):
    """Age band label of an age column; outside (0, 100] or null gives null."""
    return bucketize(c, AGE_EDGES, AGE_LABELS)


@report
def age_group_profile(t: Catalog) -> DataFrame:
    """Plays, skip rate, revenue and mean listen per listener age group, weighted by play.

    Plays are first reduced to one partial row per user, so the join to the growing
    users table moves one row per listener rather than every play.
    """
    per_user = measured_plays(t).groupBy("user_id").agg(*summed_measures())
    ages = t.users.select("user_id", age_group("age").alias("age_group")).where(F.col("age_group").isNotNull())
    return (
        per_user.join(ages, "user_id", "inner")
        .groupBy("age_group")
        .agg(*final_measures("sessions", "skip_rate", "revenue", "avg_listen"))
        .select(bucket_order("age_group", AGE_LABELS).alias("sort_order"), "age_group",
                "sessions", "skip_rate", "revenue", "avg_listen")
        .orderBy("sort_order")
    )


AGE_GROUP_PROFILE_SQL = """
WITH u AS (SELECT user_id, CASE WHEN age > 0 AND age <= 25 THEN 1 WHEN age > 25 AND age <= 35 THEN 2
                                WHEN age > 35 AND age <= 45 THEN 3 WHEN age > 45 AND age <= 55 THEN 4
                                WHEN age > 55 AND age <= 100 THEN 5 END AS sort_order FROM users)
SELECT u.sort_order::INT AS sort_order,
       ['<25', '25-34', '35-44', '45-54', '55+'][u.sort_order] AS age_group,
       count(*)::BIGINT AS sessions, avg(s.skipped::INT) AS skip_rate,
       coalesce(sum(s.estimated_revenue_usd), 0)::DOUBLE AS revenue, avg(s.listen_seconds) AS avg_listen
FROM listening_sessions s JOIN u USING (user_id) WHERE u.sort_order IS NOT NULL
GROUP BY 1, 2 ORDER BY 1
"""


@report
def genre_affinity_by_age(t: Catalog) -> DataFrame:
    """How much each genre over- or under-indexes in each listener age group against its share of
    all plays: lift to 2 places, 0.0 for empty cells.

    Plays are counted per listener and genre before they meet the users table.
    """
    ages = t.users.select("user_id", age_group("age").alias("age_group")).where(F.col("age_group").isNotNull())
    counts = (
        t.sessions.groupBy("user_id", "genre_id").agg(rows().alias("n"))
        .join(t.genres.select("genre_id", "genre_name"), "genre_id")
        .join(ages, "user_id")
        .groupBy("age_group", "genre_name").agg(F.sum("n").alias("sessions"))
    )
    lifted = over_index(dense_grid(counts, "age_group", "genre_name", "sessions"), "age_group", "genre_name", "sessions")
    return lifted.select(
        bucket_order("age_group", AGE_LABELS).alias("sort_order"), "age_group", "genre_name", "sessions",
        F.coalesce(round_even("over_index", 2), F.lit(0.0)).alias("over_index"),
    )


GENRE_AFFINITY_BY_AGE_SQL = """
WITH u AS (SELECT user_id, CASE WHEN age > 0 AND age <= 25 THEN 1 WHEN age > 25 AND age <= 35 THEN 2
                                WHEN age > 35 AND age <= 45 THEN 3 WHEN age > 45 AND age <= 55 THEN 4
                                WHEN age > 55 AND age <= 100 THEN 5 END AS o FROM users),
p AS (SELECT u.o, g.genre_name FROM listening_sessions s JOIN u USING (user_id) JOIN genres g USING (genre_id) WHERE u.o IS NOT NULL),
grid AS (SELECT * FROM (SELECT DISTINCT o FROM p), (SELECT DISTINCT genre_name FROM p)),
n AS (SELECT o, genre_name, count(*) AS n FROM p GROUP BY 1, 2),
x AS (SELECT grid.o, grid.genre_name, coalesce(n.n, 0)::BIGINT AS sessions FROM grid LEFT JOIN n USING (o, genre_name)),
y AS (SELECT *, sum(sessions) OVER (PARTITION BY o) AS rt, sum(sessions) OVER (PARTITION BY genre_name) AS ct,
             sum(sessions) OVER () AS gt FROM x)
SELECT o::INT AS sort_order, ['<25', '25-34', '35-44', '45-54', '55+'][o] AS age_group, genre_name, sessions,
       round_even((sessions::DOUBLE / rt) / (ct::DOUBLE / gt) * 100, 0) / 100 AS over_index
FROM y
"""


@report
def tier_distribution(t: Catalog) -> DataFrame:
    """Users per stored profile tier (case-sensitive) and their share, largest first."""
    counts = (
        t.users.where(F.col("subscription_tier").isNotNull())
        .groupBy(F.col("subscription_tier").alias("tier"))
        .agg(rows().alias("users"))
    )
    return share_of_total(counts, "users").orderBy(F.col("users").desc(), "tier")


TIER_DISTRIBUTION_SQL = """
SELECT subscription_tier AS tier, count(*)::BIGINT AS users, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM users WHERE subscription_tier IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1
"""


def free_upgraders(t: Catalog, after=None, until=None) -> DataFrame:
    """User ids of upgrades out of the Free tier, optionally with event time in ``(after, until]``."""
    cond = (F.col("event_type") == "upgrade") & (F.col("from_tier") == "Free")
    if after is not None:
        cond = cond & (F.col("event_ts") > after)
    if until is not None:
        cond = cond & (F.col("event_ts") <= until)
    return t.events.where(cond).select("user_id")


@report
def conversion_by_quartile(t: Catalog, strict: bool = False) -> DataFrame:
    """Free-to-paid conversion by quartile of each listener's Free-tier play count.

    Quartile edges are exact interpolated quantiles of the per-user counts; buckets are
    right-closed with the minimum in the first, and empty buckets are absent.
    """
    free_counts = (
        measured_plays(t).where(F.col("subscription_tier") == "Free").groupBy("user_id").agg(F.sum("_n").alias("free_sessions"))
    )
    marked = mark_join(free_counts, free_upgraders(t), "user_id", "upgraded")
    bucketed = quantile_bucket(marked, "free_sessions", QUARTILE_LABELS, strict=strict, label="quartile")
    return (
        bucketed.groupBy("sort_order", "quartile")
        .agg(rows().alias("users"), F.count_if("upgraded").alias("upgraded"))
        .withColumn("conv_rate", div(F.col("upgraded"), F.col("users")))
        .orderBy("sort_order")
    )


CONVERSION_BY_QUARTILE_SQL = """
WITH n AS (SELECT user_id, count(*) AS n FROM listening_sessions WHERE subscription_tier = 'Free' GROUP BY 1),
e AS (SELECT quantile_cont(n, [0.0, 0.25, 0.5, 0.75, 1.0]) AS q FROM n),
up AS (SELECT DISTINCT user_id FROM subscription_events WHERE event_type = 'upgrade' AND from_tier = 'Free'),
b AS (SELECT n.user_id, CASE WHEN n <= q[2] THEN 1 WHEN n <= q[3] THEN 2 WHEN n <= q[4] THEN 3 ELSE 4 END AS sort_order,
             up.user_id IS NOT NULL AS upgraded
      FROM n, e LEFT JOIN up ON up.user_id = n.user_id)
SELECT sort_order::INT AS sort_order, ['Q1 Low', 'Q2 Mid-Low', 'Q3 Mid-High', 'Q4 Heavy'][sort_order] AS quartile,
       count(*)::BIGINT AS users, count(*) FILTER (WHERE upgraded)::BIGINT AS upgraded,
       count(*) FILTER (WHERE upgraded)::DOUBLE / count(*) AS conv_rate
FROM b GROUP BY 1, 2 ORDER BY 1
"""


@report
def conversion_lift(t: Catalog) -> DataFrame:
    """Each Free-usage quartile's conversion rate relative to the pooled rate, minus one."""
    q = conversion_by_quartile(t)
    everything = Window.partitionBy()
    pooled = div(F.sum("upgraded").over(everything), F.sum("users").over(everything))
    return q.select(
        "sort_order", "quartile", "conv_rate",
        F.when(pooled != 0, div(F.col("conv_rate"), pooled) - 1).alias("lift"),
    ).orderBy("sort_order")


CONVERSION_LIFT_SQL = (
    "WITH q AS (" + CONVERSION_BY_QUARTILE_SQL + """),
p AS (SELECT sum(upgraded)::DOUBLE / sum(users) AS pooled FROM q)
SELECT sort_order, quartile, conv_rate, CASE WHEN pooled = 0 THEN NULL ELSE conv_rate / pooled - 1 END AS lift
FROM q, p ORDER BY 1
"""
)
