"""How much each account's listening resembles that of the flagged fraud cluster.

High scores of unflagged accounts point to bots not found yet, low scores of flagged ones to
doubtful flags.  Accounts are dealt into folds, and each fold is scored by a model that learned
from the others alone, so no account's own flag has any part in its score.
"""

from __future__ import annotations

import functools

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.jobs.output import output_root, write_table
from soundcheck.sources.catalog import Catalog

FEATURES = (
    "plays", "active_days", "plays_per_day", "skip_rate", "discovery_rate", "mean_listen", "listen_spread", "short_share",
    "stuck_share", "night_share", "free_share", "revenue_per_play", "tracks_per_play", "artists_per_play", "devices_per_play",
    "markets", "away_share", "age", "paid_profile", "registered_day",
)


def account_features(t: Catalog) -> DataFrame:
    """One row per users row with its flag and numbers that describe its listening."""
    seconds, home = F.col("listen_seconds"), F.col("_home")

    def share(condition):
        return F.avg(F.coalesce(condition, F.lit(False)).cast("int"))

    by_market = t.sessions.groupBy("user_id", "country_code").agg(F.count(F.lit(1)).alias("_n"))
    markets = (
        by_market.join(t.users.select("user_id", F.col("country_code").alias("_home")), "user_id")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("markets"), (F.sum(F.when(F.col("country_code") != home, F.col("_n"))) / F.sum("_n")).alias("away_share"))
    )
    plays = t.sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.size(F.collect_set(F.to_date("listen_start_ts"))).alias("active_days"),
        F.avg(F.col("skipped").cast("int")).alias("skip_rate"),
        F.avg(F.col("new_artist_discovered").cast("int")).alias("discovery_rate"),
        F.avg(F.least(seconds, F.lit(3600.0))).alias("mean_listen"),
        F.stddev(F.least(seconds, F.lit(3600.0))).alias("listen_spread"),
        share(seconds < 35).alias("short_share"),
        share(seconds > 3600).alias("stuck_share"),
        share(F.hour("listen_start_ts") < 6).alias("night_share"),
        share(F.col("subscription_tier") == "Free").alias("free_share"),
        F.avg(F.col("estimated_revenue_usd").cast("double")).alias("revenue_per_play"),
        *[F.approx_count_distinct(f"{c}_id").alias(f"_{c}s") for c in ("track", "artist", "device")],
    )
    users = t.users.select(
        "user_id", "is_fraud_cluster", "age",
        F.coalesce(F.lower("subscription_tier") != "free", F.lit(False)).alias("paid_profile"),
        F.unix_date(F.to_date("registered_ts")).alias("registered_day"),
    )
    wide = users.join(plays, "user_id", "left").join(markets, "user_id", "left").withColumns({
        "plays_per_day": F.try_divide("plays", "active_days"),
        **{f"{c}_per_play": F.try_divide(f"_{c}", "plays") for c in ("tracks", "artists", "devices")},
    })
    return wide.select("user_id", "is_fraud_cluster", *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def fraud_account_scores(spark: SparkSession, root: str, out: str | None = None, folds: int = 5) -> DataFrame:
    """``(user_id, is_fraud_cluster, fraud_score)`` for every account, those with a null flag or without plays included.

    Where the other folds hold only flagged or only unflagged accounts, there is nothing to tell apart: the
    score is 1 or 0 then, and 0 without any known flag.
    """
    features = account_features(Catalog.load(spark, root)).withColumn("_fold", F.pmod(F.xxhash64("user_id"), F.lit(folds)))
    accounts = write_table(features, output_root(spark, root, out), "account_features")
    known = accounts.where(F.col("is_fraud_cluster").isNotNull()).withColumn("_label", F.col("is_fraud_cluster").cast("double"))
    learner = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_features"),
        RandomForestClassifier(featuresCol="_features", labelCol="_label", probabilityCol="_p", numTrees=60, maxDepth=6, seed=7),
    ])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def others(fold: int) -> DataFrame:
        # The forest draws its samples by partition and position: the same rows must lie in the same places.
        return known.where(F.col("_fold") != fold).repartition(parts, "user_id").sortWithinPartitions("user_id")

    flags = known.select("_fold", "is_fraud_cluster").distinct().collect()

    def scored(fold: int) -> DataFrame:
        own = accounts.where(F.col("_fold") == fold)
        learned = {flag for other, flag in flags if other != fold}
        if len(learned) < 2:
            return own.select("user_id", "is_fraud_cluster", F.lit(float(True in learned)).alias("fraud_score"))
        return learner.fit(others(fold)).transform(own).select("user_id", "is_fraud_cluster", vector_to_array("_p")[1].alias("fraud_score"))

    return functools.reduce(DataFrame.unionByName, map(scored, range(folds)))
