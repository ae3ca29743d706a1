"""Retention: of the listeners who first played in a month, how many came back in each later month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.plans.base import div, report, rows
from soundcheck.sources.catalog import Catalog


@report
def listener_retention_cohorts(t: Catalog) -> DataFrame:
    """Per month of first play and month since then: size of the cohort, listeners active, and their share.

    Month 0 is the cohort's own.  Every cohort has a row for each month up to the latest play,
    months in which nobody returned included.  Plays without a start time are left out.
    """
    ts = F.col("listen_start_ts")
    # Months count from year 0, so that they can be subtracted.  A listener has one short set of them.
    active = (
        t.sessions.where(ts.isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.year(ts) * 12 + F.month(ts) - 1).alias("_months"))
    )
    first = F.array_min("_months")
    counts = active.select(first.alias("_first"), F.explode("_months").alias("_month")).groupBy("_first", "_month").agg(
        rows().alias("_n")
    )
    cohorts = counts.groupBy("_first").agg(F.map_from_entries(F.collect_list(F.struct("_month", "_n"))).alias("_by_month"))
    last = F.max(F.array_max(F.map_keys("_by_month"))).over(Window.partitionBy())
    size = F.element_at("_by_month", F.col("_first"))
    listeners = F.coalesce(F.try_element_at("_by_month", F.col("_month")), F.lit(0)).cast("long")
    return (
        cohorts.withColumn("_last", last)
        .select("*", F.explode(F.sequence("_first", "_last")).alias("_month"))
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("_first") / 12), F.col("_first") % 12 + 1).alias("cohort_month"),
            (F.col("_month") - F.col("_first")).cast("int").alias("month_number"),
            size.alias("cohort_size"),
            listeners.alias("listeners"),
            div(listeners, size).alias("retention"),
        )
        .orderBy("cohort_month", "month_number")
    )


LISTENER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', listen_start_ts)::DATE AS m FROM listening_sessions
           WHERE listen_start_ts IS NOT NULL),
c AS (SELECT user_id, min(m) AS c FROM m GROUP BY 1),
s AS (SELECT c, count(*) AS size FROM c GROUP BY 1),
n AS (SELECT c.c, m.m, count(*) AS n FROM m JOIN c USING (user_id) GROUP BY 1, 2),
g AS (SELECT c, size, unnest(generate_series(c, (SELECT max(m) FROM m), INTERVAL 1 MONTH))::DATE AS m FROM s)
SELECT strftime(g.c, '%Y-%m') AS cohort_month, date_diff('month', g.c, g.m)::INT AS month_number, g.size AS cohort_size,
       coalesce(n.n, 0) AS listeners, coalesce(n.n, 0)::DOUBLE / g.size AS retention
FROM g LEFT JOIN n ON n.c = g.c AND n.m = g.m ORDER BY 1, 2
"""
