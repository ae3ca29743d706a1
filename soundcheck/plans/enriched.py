"""The wide play table: every play with calendar fields and four lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.functions.columns import calendar_part, month_abbr, year_month
from soundcheck.operators.joins import lookup
from soundcheck.plans.base import report
from soundcheck.plans.segments import age_group
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import PLAYS


@report
def enriched_sessions(t: Catalog) -> DataFrame:
    """All 14 play columns plus year_month, year, month, month_name, genre_name,
    country_name, device_type, age_group and is_fraud_cluster.

    Every play is kept once: lookups are left joins on exact keys, and the dimension
    sides are unique by key.  The three fixed dimensions are broadcast; the users side
    is left to Spark's size check (sort-merge when it is large).
    """
    ts = F.col("listen_start_ts")
    plays = t.sessions.select(
        *[f.name for f in PLAYS.fields],
        year_month(ts).alias("year_month"),
        calendar_part(ts, "year").alias("year"),
        calendar_part(ts, "month").alias("month"),
        month_abbr(ts).alias("month_name"),
    )
    users = t.users.select("user_id", age_group("age").alias("age_group"), "is_fraud_cluster")
    out = lookup(plays, t.genres, "genre_id", ["genre_name"])
    out = lookup(out, t.countries, "country_code", ["country_name"])
    out = lookup(out, t.devices, "device_id", ["device_type"])
    out = lookup(out, users, "user_id", ["age_group", "is_fraud_cluster"])
    cols = [f.name for f in PLAYS.fields] + [
        "year_month", "year", "month", "month_name", "genre_name", "country_name", "device_type",
        "age_group", "is_fraud_cluster",
    ]
    return out.select(*cols)


ENRICHED_SESSIONS_SQL = """
SELECT s.*, strftime(s.listen_start_ts, '%Y-%m') AS year_month, year(s.listen_start_ts)::INT AS year,
       month(s.listen_start_ts)::INT AS month, strftime(s.listen_start_ts, '%b') AS month_name,
       g.genre_name, c.country_name, d.device_type,
       CASE WHEN u.age > 0 AND u.age <= 25 THEN '<25' WHEN u.age > 25 AND u.age <= 35 THEN '25-34'
            WHEN u.age > 35 AND u.age <= 45 THEN '35-44' WHEN u.age > 45 AND u.age <= 55 THEN '45-54'
            WHEN u.age > 55 AND u.age <= 100 THEN '55+' END AS age_group,
       u.is_fraud_cluster
FROM listening_sessions s LEFT JOIN genres g USING (genre_id) LEFT JOIN countries c USING (country_code)
LEFT JOIN devices d USING (device_id) LEFT JOIN users u USING (user_id)
"""
