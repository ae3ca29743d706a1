"""Plan checks: no Python UDFs or Cartesian products, filters and column pruning reach the scan."""

import contextlib
import io

import pytest

from soundcheck.plans import alerts, churn, fraud, geography, quality, segments
from tests.conftest import data_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("build", [
    geography.country_genre_over_index, churn.pre_churn_engagement, fraud.fraud_kpis,
    segments.conversion_by_quartile, alerts.session_drop_alerts, fraud.listen_duration_distribution,
])
def test_no_python_or_cartesian(spark, build):
    plan = _plan(build(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_is_pruned_and_filtered(spark):
    df = churn.churn_by_month(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "EqualTo(event_type,churn)" in plan and "GreaterThanOrEqual(event_ts" in plan
    assert "ReadSchema: struct<event_ts:timestamp_ntz,event_type:string>" in plan


def test_profile_counts_each_kind_of_value_from_its_own_columns(spark):
    plan = _plan(quality.column_profile(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<session_id:string,country_code:string," in plan
    assert "ReadSchema: struct<listen_start_ts:timestamp_ntz>" in plan
