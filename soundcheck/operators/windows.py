"""Shares and indices over aggregated rows.

These use window sums; an unpartitioned window gathers its input in one task, so apply
them to grouped results (bounded by the number of groups), never to raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _everything() -> Window:
    return Window.partitionBy()


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def pct_vs_mean(df: DataFrame, value: str, out: str = "pct_vs_avg") -> DataFrame:
    """``(x / mean(x) - 1) * 100`` against the mean over all rows."""
    return df.withColumn(out, (_div(F.col(value), F.avg(value).over(_everything())) - F.lit(1.0)) * F.lit(100.0))


def share_of_total(df: DataFrame, value: str, out: str = "share") -> DataFrame:
    """Share of the grand total of ``value``."""
    return df.withColumn(out, _div(F.col(value), F.sum(value).over(_everything())))


def share_within(df: DataFrame, group: str, value: str, out: str = "share") -> DataFrame:
    """Share of ``value`` within its ``group`` (row-normalising a long matrix)."""
    return df.withColumn(out, _div(F.col(value), F.sum(value).over(Window.partitionBy(group))))


def over_index(df: DataFrame, row: str, column: str, value: str, out: str = "over_index") -> DataFrame:
    """Lift of a cell: ``(cell / row total) / (column total / grand total)``; null when a total is 0."""
    row_total = F.sum(value).over(Window.partitionBy(row))
    col_total = F.sum(value).over(Window.partitionBy(column))
    grand = F.sum(value).over(_everything())
    return df.withColumn(out, _div(_div(F.col(value), row_total), _div(col_total, grand)))
