"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.llm.shared import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest among them and itself.

    ``larger``: ties the larger neighbours only; otherwise the node and its smaller ones.
    """
    near = edges.union(edges.select(F.col("b"), F.col("a"))) if larger else edges
    least = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    near = near.join(least, "a")
    if larger:
        ties = near.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        ties = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return ties.where(F.col("a") != F.col("b")).distinct()


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The partition's edges as ties of each node to the smallest one it reaches there."""
    root: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := root.setdefault(i, i)) != i:
            root[i] = root[up]
            i = up
        return i

    for batch in batches:
        for a, b in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    ties = [(i, top(i)) for i in root]
    ties = [x for x in ties if x[0] != x[1]]
    yield pa.record_batch([pa.array([x[k] for x in ties], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _settled(ties: DataFrame) -> bool:
    """Whether every node is tied once, and to a node that is tied to none."""
    nodes = ties.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        ties.select("b", F.lit(0), F.lit(1)))
    return nodes.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected with, for every id that has an edge
    to another and is not a root itself.

    ``edges`` has two long columns.  Each partition first folds its own edges into ties to a
    local root.  Then large-star and small-star steps take turns until every node is tied to
    the root of its component; the number of steps grows with the logarithm of the longest
    path.  They only group and join, so no component has to fit in one task.
    """
    now = stored(edges.toDF("a", "b").mapInArrow(_fold, "a long, b long"))
    while not _settled(now):
        now = stored(_star(_star(now, larger=True), larger=False).mapInArrow(_fold, "a long, b long"))
    return now.select(F.col("a").alias("id"), F.col("b").alias("root"))
