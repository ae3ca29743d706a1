"""Account scores: complete, telling, and blind to an account's own flag."""

from __future__ import annotations

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from soundcheck.models.fraud_accounts import fraud_account_scores
from tests.builders import catalog


def test_scores_ignore_an_accounts_own_flag(spark, mid_dir, tmp_path):
    users = spark.read.parquet(f"{mid_dir}/users.parquet")
    scores = fraud_account_scores(spark, mid_dir, str(tmp_path / "a")).cache()
    assert scores.count() == users.count() and scores.where("fraud_score IS NULL OR fraud_score NOT BETWEEN 0 AND 1").isEmpty()
    known = scores.where("is_fraud_cluster IS NOT NULL").withColumn("label", F.col("is_fraud_cluster").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="fraud_score", labelCol="label").evaluate(known) > 0.7

    # The same tables with the flag of one account turned round.
    account = scores.where("is_fraud_cluster").agg(F.min("user_id")).first()[0]
    changed = tmp_path / "changed"
    changed.mkdir()
    for name in os.listdir(mid_dir):
        if name != "users.parquet":
            os.symlink(f"{mid_dir}/{name}", changed / name)
    flag = F.when(F.col("user_id") == account, F.lit(False)).otherwise(F.col("is_fraud_cluster"))
    users.withColumn("is_fraud_cluster", flag).write.parquet(f"{changed}/users.parquet")
    again = fraud_account_scores(spark, str(changed), str(tmp_path / "b"))
    before, after = (s.where(F.col("user_id") == account).first().fraud_score for s in (scores, again))
    assert abs(before - after) < 1e-9


def test_accounts_without_two_flags_to_learn_from(spark, tmp_path):
    # Accounts and a play made up for this test.
    users = [dict(user_id=1, is_fraud_cluster=True), dict(user_id=2, is_fraud_cluster=None), dict(user_id=3, is_fraud_cluster=None)]
    tables = catalog(spark, users=users, plays=[dict(user_id=1)])
    for name in ("users", "listening_sessions"):
        tables.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    scores = {r.user_id: r.fraud_score for r in fraud_account_scores(spark, str(tmp_path), str(tmp_path / "out"), folds=50).collect()}
    assert scores == {1: 0.0, 2: 1.0, 3: 1.0}
