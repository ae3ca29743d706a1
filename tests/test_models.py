"""Held-out quality of the predictive scores (area under the ROC curve)."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from soundcheck.models.churn_risk import churn_risk_scores
from soundcheck.models.skip_model import skip_probability_model
from tests.conftest import data_dir


def _auc(df, score, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="y")
    return ev.evaluate(df.withColumn("y", F.col(label).cast("double")))


def test_skip_model_beats_chance(spark):
    scored = skip_probability_model(spark, data_dir("sf0.01")).cache()
    assert scored.where("skip_probability < 0 OR skip_probability > 1").count() == 0
    assert _auc(scored, "skip_probability", "skipped") >= 0.58


def test_churn_scores_rank_churners(spark):
    scored = churn_risk_scores(spark, data_dir("sf0.1")).cache()
    assert scored.count() == scored.select("user_id", "month_start").distinct().count()
    assert scored.where("month_start < DATE'2024-07-01'").count() == 0
    if scored.where("label").count() >= 100:
        assert _auc(scored, "churn_score", "label") >= 0.62
