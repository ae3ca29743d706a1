"""Monthly churn-risk scores for active listeners.

Panel: for each month start ``m`` in a range and each user with a play in the 60 days
before ``m``, one row.  The label is a churn event in ``[m, m + 30 days)``.  Features use
only plays and events strictly before ``m`` plus the user profile.  A logistic regression
learns from months before the split and scores the months from it.

Every feature is an aggregation keyed by (user, month): each daily play summary is
exploded to the (at most three) month starts whose 60-day look-back covers it, and each
event to the later month starts, so no join pairs plays with months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.jobs.output import output_root, write_table
from soundcheck.sources.catalog import Catalog

FEATURES = (
    "plays_recent", "plays_prior", "skip_rate_recent", "days_since_last_play", "free_share",
    "active_days", "churns_before", "upgrades_before", "downgrades_before", "events_before",
    "is_fraud", "age_known", "age", "paid_profile",
)


def _month_starts_after(day, last: dt.date, horizon_days: int | None = None):
    """Month starts strictly after ``day`` (and within ``horizon_days`` of it), up to ``last``."""
    first = F.add_months(F.trunc(day, "month"), 1)
    end = F.lit(last)
    if horizon_days is not None:
        end = F.least(end, F.trunc(F.date_add(day, horizon_days), "month"))
    return F.when(first <= end, F.sequence(first, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())


def churn_panel(t: Catalog, first: dt.date, last: dt.date, lookback: int = 60, horizon: int = 30) -> DataFrame:
    """Panel rows ``(user_id, month_start)`` with features and the churn label."""
    daily = (
        t.sessions.where(F.col("listen_start_ts").isNotNull())
        .groupBy("user_id", F.to_date("listen_start_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("skipped")).alias("skips"),
            F.count("skipped").alias("flagged"),
            F.count_if(F.col("subscription_tier") == "Free").alias("free"),
        )
    )
    # day d is in the look-back of m when m - lookback <= d < m, i.e. d < m <= d + lookback
    per_month = daily.withColumn("month_start", F.explode(_month_starts_after(F.col("day"), last, lookback)))
    per_month = per_month.where(
        (F.col("month_start") >= F.lit(first)) & (F.date_add(F.col("day"), lookback) >= F.col("month_start"))
    )
    recent = F.datediff(F.col("month_start"), F.col("day")) <= 30
    plays = per_month.groupBy("user_id", "month_start").agg(
        F.sum(F.when(recent, F.col("n")).otherwise(0)).alias("plays_recent"),
        F.sum(F.when(~recent, F.col("n")).otherwise(0)).alias("plays_prior"),
        F.try_divide(F.sum(F.when(recent, F.col("skips"))).cast("double"),
                     F.sum(F.when(recent, F.col("flagged"))).cast("double")).alias("skip_rate_recent"),
        F.min(F.datediff(F.col("month_start"), F.col("day"))).alias("days_since_last_play"),
        F.try_divide(F.sum("free").cast("double"), F.sum("n").cast("double")).alias("free_share"),
        F.count(F.lit(1)).alias("active_days"),
    )
    ev = t.events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    et = F.lower(F.col("event_type"))
    history = (
        ev.withColumn("month_start", F.explode(_month_starts_after(F.to_date("event_ts"), last)))
        .where(F.col("month_start") >= F.lit(first))
        .groupBy("user_id", "month_start")
        .agg(
            F.count_if(et == "churn").alias("churns_before"),
            F.count_if(et == "upgrade").alias("upgrades_before"),
            F.count_if(et == "downgrade").alias("downgrades_before"),
            F.count(F.lit(1)).alias("events_before"),
        )
    )
    # A churn counts for every month start in the horizon before it: one on 2 March also for 1 February.
    starts = F.sequence(F.trunc(F.date_sub(F.to_date("event_ts"), horizon), "month"),
                        F.trunc(F.to_date("event_ts"), "month"), F.expr("INTERVAL 1 MONTH"))
    labels = (
        ev.where(F.col("event_type") == "churn")
        .select("user_id", "event_ts", F.explode(starts).alias("month_start"))
        .select("user_id", "month_start",
                F.timestamp_diff("SECOND", F.col("month_start").cast("timestamp_ntz"), F.col("event_ts")).alias("_s"))
        .where(F.col("_s") < horizon * 86400)
        .select("user_id", "month_start").distinct().withColumn("label", F.lit(True))
    )
    users = t.users.select(
        "user_id",
        F.coalesce(F.col("is_fraud_cluster").cast("int"), F.lit(0)).alias("is_fraud"),
        F.col("age").isNotNull().cast("int").alias("age_known"),
        F.coalesce(F.col("age"), F.lit(0)).cast("double").alias("age"),
        F.coalesce(F.lower(F.col("subscription_tier")) != "free", F.lit(False)).cast("int").alias("paid_profile"),
    )
    panel = (
        plays.join(history, ["user_id", "month_start"], "left")
        .join(labels, ["user_id", "month_start"], "left")
        .join(users, "user_id", "left")
    )
    return panel.select(
        "user_id", "month_start",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES],
        F.coalesce(F.col("label"), F.lit(False)).alias("label"),
    )


def churn_risk_scores(spark: SparkSession, root: str, first: dt.date = dt.date(2023, 1, 1),
                      last: dt.date = dt.date(2024, 12, 1), split: dt.date = dt.date(2024, 7, 1),
                      out: str | None = None) -> DataFrame:
    """Churn score in [0, 1] for each active listener and month start from ``split`` on.

    The panel is written once; training goes over it many times.
    """
    panel = write_table(churn_panel(Catalog.load(spark, root), first, last), output_root(spark, root, out), "churn_panel")
    train = panel.where(F.col("month_start") < F.lit(split)).withColumn("y", F.col("label").cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(panel.where(F.col("month_start") >= F.lit(split)))
    return scored.select(
        "user_id", "month_start", vector_to_array("probability")[1].alias("churn_score"), "label"
    )
