"""Reshaping: dense cross tabs, pivots, unpivots, tagged unions and ordered domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def dense_crosstab(df: DataFrame, row: str, column: str, value: str = "sessions", weight: str | None = None) -> DataFrame:
    """Row counts for every (row, column) pair of observed values, absent pairs as 0.

    Rows with a null ``row`` or ``column`` are left out.  A row counts as many times as its ``weight``
    column says, if one is named.  ``df`` is read and counted once.
    """
    counts = (
        df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
        .groupBy(row, column)
        .agg(F.sum(F.col(weight) if weight else F.lit(1)).alias(value))
    )
    return dense_grid(counts, row, column, value)


def dense_grid(counts: DataFrame, row: str, column: str, value: str) -> DataFrame:
    """``counts``, one row per observed pair, with the pairs that are missing added as 0.

    Each row value holds its counts in a map, and a window over these few maps gives every
    row value the list of all observed column values.
    """
    cells = counts.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(column, value))).alias("_cells"))
    every = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(Window.partitionBy())))
    return (
        cells.select(row, "_cells", every.alias("_every"))
        .select(row, "_cells", F.explode("_every").alias(column))
        .select(row, column, F.coalesce(F.try_element_at("_cells", F.col(column)), F.lit(0)).cast("long").alias(value))
    )


def pivot_sum(df: DataFrame, index: str, column: str, value: str, domain: Sequence[str]) -> DataFrame:
    """Sum ``value`` spread into one column per listed ``column`` value; gaps as 0.

    Values outside ``domain`` get no column but their ``index`` rows still appear.
    """
    wide = df.groupBy(index).pivot(column, list(domain)).agg(F.sum(value))
    return wide.select(index, *[F.coalesce(F.col(f"`{d}`"), F.lit(0)).alias(d) for d in domain])


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                     name: str = "metric", value: str = "value") -> DataFrame:
    """Measure columns to ``(ids..., metric, value)`` rows, values as double."""
    cast = df.select(*ids, *[F.col(m).cast("double").alias(m) for m in measures])
    return cast.unpivot(list(ids), list(measures), name, value)


def union_tagged(frames: dict[str, DataFrame], tag: str) -> DataFrame:
    """Stack frames with the same columns, adding ``tag`` = the frame's key; duplicates kept."""
    out = None
    for label, df in frames.items():
        tagged = df.withColumn(tag, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def domain_frame(spark: SparkSession, key: str, domain: Sequence, order: str = "sort_order") -> DataFrame:
    """A literal list as rows ``(order, key)``, ``order`` counting from 1."""
    arr = F.array(*[F.lit(v) for v in domain])
    return spark.range(1).select(F.posexplode(arr).alias("_pos", key)).select(
        (F.col("_pos") + 1).cast("int").alias(order), key
    )


def reindex_domain(df: DataFrame, key: str, domain: Sequence, order: str = "sort_order") -> DataFrame:
    """One row per listed value, in list order; absent values get nulls, unlisted ones are dropped."""
    frame = domain_frame(df.sparkSession, key, domain, order)
    return frame.join(F.broadcast(df.where(F.col(key).isin(list(domain)))), key, "left").orderBy(order)


def order_by_domain(df: DataFrame, key: str, domain: Sequence, order: str = "sort_order") -> DataFrame:
    """Observed rows only, sorted by the position of ``key`` in ``domain`` (added as ``order``)."""
    pos = F.array_position(F.array(*[F.lit(v) for v in domain]), F.col(key)).cast("int")
    return df.withColumn(order, F.when(pos > 0, pos)).orderBy(order)
