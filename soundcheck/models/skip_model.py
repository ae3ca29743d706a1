"""Skip probability of a play from its context, track, listener and tier.

Plays before the split date train a logistic regression; later plays are scored.  Track
and listener skip tendencies are smoothed rates learned from the training plays only, and
a training play is left out of its own rates, so no play's label reaches its features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.jobs.output import output_root, write_table
from soundcheck.sources.catalog import Catalog

PRIOR_WEIGHT = 20.0


def _skips(plays: DataFrame) -> DataFrame:
    """Plays and skips of each track (``user_id`` null), each listener (``track_id`` null) and in all (both null), in one pass."""
    by = F.grouping_id().alias("by")
    return plays.groupingSets([["track_id"], ["user_id"], []], "track_id", "user_id").agg(
        by, F.count(F.lit(1)).alias("plays"), F.sum(F.col("skipped").cast("long")).alias("skips"))


def _with_skips(table: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``table`` with the number of training plays and skips of each ``key``; keys that only
    plays have are added."""
    return table.join(counts.select(key, F.col("plays").alias(f"{key}_plays"), F.col("skips").alias(f"{key}_skips")), key, "full")


def _rate(key: str, prior: Column) -> Column:
    """Smoothed skip rate of ``key``, from all training plays but the row's own."""
    own = F.col("in_training").cast("int")
    skips = F.col(f"{key}_skips") - own * F.col("skipped").cast("long")
    plays = F.col(f"{key}_plays") - own
    return F.coalesce((skips + prior * PRIOR_WEIGHT) / (plays + PRIOR_WEIGHT), prior)


def skip_probability_model(spark: SparkSession, root: str, split: dt.datetime = dt.datetime(2024, 10, 1), out: str | None = None) -> DataFrame:
    """Skip probability for each labelled play starting on or after ``split``.

    Features are written once; training goes over them many times.
    """
    t, work = Catalog.load(spark, root), output_root(spark, root, out)
    cut = F.lit(split).cast("timestamp_ntz")
    plays = t.sessions.where(F.col("skipped").isNotNull() & F.col("listen_start_ts").isNotNull()).withColumn("in_training", F.col("listen_start_ts") < cut)
    counts = write_table(_skips(plays.where("in_training")), work, "skip_counts")
    prior = counts.where("by = 3").select(F.col("skips") / F.col("plays")).scalar()
    tracks = t.tracks.select(
        "track_id",
        F.coalesce(F.col("is_algorithmic_recommendation").cast("double"), F.lit(0.5)).alias("algorithmic"),
        F.coalesce(F.col("duration_seconds").cast("double"), F.lit(0.0)).alias("duration"),
    )
    users = t.users.select(
        "user_id", F.coalesce(F.col("is_fraud_cluster").cast("double"), F.lit(0.0)).alias("fraud"),
    )
    known_tracks, known_users = _with_skips(tracks, counts.where("by = 1"), "track_id"), _with_skips(users, counts.where("by = 2"), "user_id")
    features = plays.join(known_tracks, "track_id", "left").join(known_users, "user_id", "left").select(
        "session_id", "skipped", "in_training",
        _rate("track_id", prior).alias("track_rate"),
        _rate("user_id", prior).alias("user_rate"),
        F.coalesce(F.col("algorithmic"), F.lit(0.5)).alias("algorithmic"),
        F.coalesce(F.col("duration"), F.lit(0.0)).alias("duration"),
        F.coalesce(F.col("fraud"), F.lit(0.0)).alias("fraud"),
        F.coalesce(F.col("new_artist_discovered").cast("double"), F.lit(0.0)).alias("discovery"),
        F.hour("listen_start_ts").cast("double").alias("hour"),
        F.coalesce(F.col("subscription_tier"), F.lit("unknown")).alias("tier"),
    )
    rows = write_table(features, work, "skip_features")

    numeric = ["track_rate", "user_rate", "algorithmic", "duration", "fraud", "discovery", "hour"]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="tier", outputCol="tier_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["tier_idx"], outputCols=["tier_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=numeric + ["tier_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="y", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(rows.where("in_training").withColumn("y", F.col("skipped").cast("double")))
    scored = model.transform(rows.where("not in_training"))
    return scored.select("session_id", vector_to_array("probability")[1].alias("skip_probability"), "skipped")
