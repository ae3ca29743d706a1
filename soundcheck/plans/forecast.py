"""Expected plays of the coming quarter in each market."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.plans.base import report
from soundcheck.sources.catalog import Catalog

#: First day of the quarter to forecast.
ORIGIN = dt.date(2024, 10, 1)


def _plays_by_month(t: Catalog, origin: dt.date) -> DataFrame:
    """Distinct plays per market and month; ``ahead`` counts months from ``origin``, -18 to 2."""
    start = F.col("listen_start_ts")
    first = F.lit(origin)
    ahead = (F.year(start) - F.year(first)) * 12 + F.month(start) - F.month(first)
    return (
        t.sessions.where((start >= F.add_months(first, -18).cast("timestamp_ntz")) & (start < F.add_months(first, 3).cast("timestamp_ntz")))
        .groupBy("country_code", ahead.alias("ahead"))
        .agg(F.count_distinct("session_id").alias("n"))
    )


def _total(first: int, last: int) -> Column:
    return F.coalesce(F.sum(F.when(F.col("ahead").between(first, last), F.col("n"))), F.lit(0))


@report
def market_play_forecast(t: Catalog, origin: dt.date = ORIGIN) -> DataFrame:
    """Forecast and actual plays per market for the three months from ``origin`` (a month's first day) on.

    All markets together give season and growth: a month is expected to have the plays of the same month
    a year before, times the last quarter's growth on its year before.  If growth slowed from the quarter
    before, it is expected to slow as much again.  Each market gets the share that it had in the last
    quarter.  Without plays a year before, the last quarter's monthly mean stands.  Only plays before
    ``origin`` enter the forecast.
    """
    per_market = _plays_by_month(t, origin).groupBy("country_code").agg(
        _total(-3, -1).alias("last"), _total(-15, -13).alias("last_before"),
        _total(-6, -4).alias("previous"), _total(-18, -16).alias("previous_before"),
        F.array(*[_total(m - 12, m - 12) for m in range(3)]).alias("season"),
        F.array(*[_total(m, m) for m in range(3)]).alias("actual"),
    )
    months = (
        t.countries.select("country_code", "country_name").join(per_market, "country_code", "left")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("ahead"))
        .withColumn("season", F.col("season")[F.col("ahead")])
    )
    # Every market has a row for each of the three months, so totals over all markets are taken within a month.
    everywhere = Window.partitionBy("ahead")
    last, last_before, previous, previous_before, season = (
        F.sum(c).over(everywhere) for c in ("last", "last_before", "previous", "previous_before", "season"))
    growth = F.try_divide(last, last_before)
    slowing = F.coalesce(F.least(F.lit(1.0), F.try_divide(growth, F.try_divide(previous, previous_before))), F.lit(1.0))
    share = F.try_divide(F.col("last"), last)
    forecast = F.coalesce(share * F.nullif(season, F.lit(0)) * growth * slowing, F.col("last") / 3, F.lit(0.0))
    return months.select(
        "country_code", "country_name", F.add_months(F.lit(origin), F.col("ahead")).alias("month_start"),
        forecast.alias("forecast_plays"), F.coalesce(F.col("actual")[F.col("ahead")], F.lit(0)).alias("plays"),
    ).orderBy("country_code", "month_start")


MARKET_PLAY_FORECAST_SQL = f"""
WITH c AS (SELECT country_code, datediff('month', DATE '{ORIGIN}', listen_start_ts) AS k, count(DISTINCT session_id) AS n
           FROM listening_sessions WHERE country_code IN (SELECT country_code FROM countries) AND listen_start_ts IS NOT NULL
           GROUP BY 1, 2),
a AS (SELECT sum(n) FILTER (WHERE k BETWEEN -3 AND -1) AS q, sum(n) FILTER (WHERE k BETWEEN -15 AND -13) AS q_before,
             sum(n) FILTER (WHERE k BETWEEN -6 AND -4) AS p, sum(n) FILTER (WHERE k BETWEEN -18 AND -16) AS p_before FROM c),
g AS (SELECT q, q / q_before * coalesce(least(1, (q / q_before) / (p / p_before)), 1) AS growth FROM a),
m AS (SELECT ahead, (SELECT sum(n) FROM c WHERE k = ahead - 12) AS season FROM range(3) r(ahead)),
l AS (SELECT country_code, sum(n) AS q FROM c WHERE k BETWEEN -3 AND -1 GROUP BY 1)
SELECT o.country_code, o.country_name, (DATE '{ORIGIN}' + to_months(m.ahead::INTEGER))::DATE AS month_start,
       coalesce(l.q / g.q * m.season * g.growth, l.q / 3, 0)::DOUBLE AS forecast_plays, coalesce(c.n, 0) AS plays
FROM countries o CROSS JOIN m CROSS JOIN g LEFT JOIN l ON l.country_code = o.country_code
LEFT JOIN c ON c.country_code = o.country_code AND c.k = m.ahead ORDER BY 1, 3
"""
