"""The value labels printed in charts and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundcheck.functions.columns import label_text
from soundcheck.functions.labels import format_measure
from soundcheck.operators.reshape import union_tagged
from soundcheck.plans.base import report
from soundcheck.plans.content import GENRE_REVENUE_SQL, genre_revenue
from soundcheck.plans.listening import SEASONALITY_SQL, TIER_STATS_SQL, seasonality, tier_stats
from soundcheck.sources.catalog import Catalog


def _labels(df: DataFrame, item: str, labels: dict[str, Column]) -> DataFrame:
    """One row per item and measure, with the measure's label."""
    each = [F.struct(F.lit(measure).alias("measure"), text.alias("label")) for measure, text in labels.items()]
    return df.select(label_text(item).alias("item"), F.explode(F.array(*each)).alias("_l")).select("item", "_l.*")


@report
def report_value_labels(t: Catalog) -> DataFrame:
    """``(report, item, measure, label)`` for seasonality, genre revenue and tier statistics:
    signed percent, currency, percent and seconds, without thousands separators."""
    return union_tagged({
        "seasonality": _labels(seasonality(t), "month_abbr", {
            "pct_vs_avg": format_measure("pct_vs_avg", "signed_percent", factor=1, grouped=False),
        }),
        "genre_revenue": _labels(genre_revenue(t), "genre_name", {
            "revenue": format_measure("revenue", "currency", grouped=False),
        }),
        "tier_stats": _labels(tier_stats(t), "tier", {
            "skip_rate": format_measure("skip_rate", "percent", 1, grouped=False),
            "revenue": format_measure("revenue", "currency", 2, grouped=False),
            "avg_listen": format_measure("avg_listen", "seconds", grouped=False),
        }),
    }, "report").select("report", "item", "measure", "label")


REPORT_VALUE_LABELS_SQL = f"""
WITH s AS ({SEASONALITY_SQL}), g AS ({GENRE_REVENUE_SQL}), t AS ({TIER_STATS_SQL})
SELECT 'seasonality' AS report, month_abbr AS item, 'pct_vs_avg' AS measure, printf('%+.0f%%', pct_vs_avg) AS label FROM s
UNION ALL SELECT 'genre_revenue', genre_name, 'revenue', printf('$%.0f', revenue) FROM g
UNION ALL SELECT 'tier_stats', tier, 'skip_rate', printf('%.1f%%', skip_rate * 100) FROM t
UNION ALL SELECT 'tier_stats', tier, 'revenue', printf('$%.2f', revenue) FROM t
UNION ALL SELECT 'tier_stats', tier, 'avg_listen', printf('%.0fs', avg_listen) FROM t
"""
