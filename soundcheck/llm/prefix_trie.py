"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, from a root without
turns on.  Training on the tree instead of on each conversation computes shared turns only once.

The tree is found by truncation peeling.  Start at the greatest depth with the conversations that
end there.  Strip the last turns of every node, add the conversations that end there, and
group what has become equal: these are the nodes of that level, and their figures are sums over
the rows that met.  In sorted order, neighbouring conversations show at which depths any nodes can meet;
turns down to the next such depth are stripped at once, and the nodes passed have the same
conversations as the one they were stripped from.  So a long conversation costs no more levels than a short one.
Each level is one grouping, in which a node that very many conversations share is summed before it travels.

Conversations are paths of fixed-size turn names (a digest of role and text, and the text's number of
words), so stripping a turn shortens the path.  Turns are ordered by ``turn``, null first, repeated
numbers by content.  Null roles and texts count as empty; rows without ``conv_id`` are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundcheck.llm.shared import new_folder, stored

#: Bytes of a turn's name: 16 of its digest and 4 of its number of words.
TURN = 20
#: Ids in one piece of a long list of conversations.
PIECE_IDS = 2_000

#: A node and those above it, to before depth ``next``, where others join.  ``before`` and ``after``: turns in common with the
#: conversations that come before and after those of the node.
_BRANCH = ("path binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ends_sha256 string, before int, after int, next int")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the names of its turns in order, for every conversation."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    name = F.concat(F.md5(F.concat_ws(":", F.char_length(role).cast("string"), role, text).cast("binary")), F.lpad(F.hex(words), 8, "0"))
    named = turns.select(turns["conv_id"].cast("long").alias("conv_id"), F.struct(turns["turn"], name.alias("name")).alias("said"))
    if conversations is not None:
        named = named.unionByName(conversations.select(conversations["conv_id"].cast("long").alias("conv_id")), allowMissingColumns=True)
    return (
        named.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
        .select("conv_id", F.unhex(F.array_join("said.name", "")).alias("path"))
    )


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of conversations with the same path, as pieces of the comma-joined list of their ids."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE_IDS):
            runs: dict[bytes, list[int]] = {}
            for path, conv in zip(batch["path"][at: at + PIECE_IDS].to_pylist(), batch["conv_id"][at: at + PIECE_IDS].to_pylist()):
                runs.setdefault(path, []).append(conv)
            yield pa.record_batch([
                pa.array(list(runs), pa.binary()), pa.array([x[0] for x in runs.values()], pa.int64()),
                pa.array([len(x) for x in runs.values()], pa.int64()), pa.array([",".join(map(str, x)) for x in runs.values()], pa.string()),
            ], names=["path", "conv_id", "n_convs", "ids"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its sorted pieces: smallest id, number, and digest of the whole list."""
    path, least, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        rows = []
        for new, conv, more, ids in zip(*(batch[c].to_pylist() for c in ("path", "conv_id", "n_convs", "ids"))):
            if new == path:
                count += more
                digest.update(b"," + ids.encode())
                continue
            if path is not None:
                rows.append((path, least, count, digest.hexdigest()))
            path, least, count, digest = new, conv, more, hashlib.sha256(ids.encode())
        yield _ended(rows)
    if path is not None:
        yield _ended([(path, least, count, digest.hexdigest())])


def _ended(rows: list[tuple[bytes, int, int, str]]) -> pa.RecordBatch:
    kinds = (pa.binary(), pa.int64(), pa.int64(), pa.string())
    return pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["path", "conv_id", "n_convs", "ends_sha256"])


def ended_together(paths: DataFrame) -> DataFrame:
    """Each distinct path, how many conversations it has, the smallest of them, and the
    digest of all their ids, ascending and joined by commas.

    A list may be long, so its pieces are made in parallel and only digested one after the other.
    """
    pieces = (
        paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_listed, "path binary, conv_id long, n_convs long, ids string")
    )
    merged = (
        pieces.repartition("path").sortWithinPartitions("path", "conv_id")
        .mapInArrow(_merged, "path binary, conv_id long, n_convs long, ends_sha256 string")
    )
    return merged


def _in_common(one: bytes | None, two: bytes | None) -> int:
    """Turns that two paths begin with alike; -1 if one is missing."""
    if one is None or two is None:
        return -1
    size = min(len(one), len(two))
    different = np.flatnonzero(np.frombuffer(one, np.uint8, size) != np.frombuffer(two, np.uint8, size)) if one[:size] != two[:size] else [size]
    return int(different[0]) // TURN


def _with_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``before`` and ``after`` of sorted paths; null at either end of the partition."""
    waiting, last = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        paths = batch["path"].to_pylist()
        between = [_in_common(a, b) for a, b in zip(paths, paths[1:])]
        first = None if waiting is None else _in_common(last, paths[0])
        if waiting is not None:
            yield _ends(waiting, first)
        waiting, last = (batch, [first, *between]), paths[-1]
    if waiting is not None:
        yield _ends(waiting, None)


def _ends(waiting: tuple[pa.RecordBatch, list[int | None]], after: int | None) -> pa.RecordBatch:
    batch, before = waiting
    return pa.record_batch([*batch.columns, pa.array(before, pa.int32()), pa.array([*before[1:], after], pa.int32())],
                           names=[*batch.schema.names, "before", "after"])


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last rows of partitions, completed from the partitions next to them."""
    for batch in batches:
        columns = {name: batch[name].to_pylist() for name in ("path", "before", "after", "previous", "following")}
        for side, other in (("before", "previous"), ("after", "following")):
            columns[side] = [_in_common(path, near) if known is None else known for known, path, near in zip(columns[side], columns["path"], columns[other])]
        kept = batch.schema.names[:-4]
        yield pa.record_batch([*[batch[c] for c in kept], *[pa.array(columns[c], pa.int32()) for c in ("before", "after")]], names=[*kept, "before", "after"])


def branches(ended: DataFrame) -> DataFrame:
    """Every distinct path as the end of a branch, up to the depth where it meets others."""
    known = "path binary, conv_id long, n_convs long, ends_sha256 string, before int, after int"
    near = stored(ended.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_with_neighbours, known))
    at_edge = F.col("before").isNull() | F.col("after").isNull()
    in_order = Window.orderBy("path")  # two rows for each partition
    edges = near.where(at_edge).select("*", F.lag("path").over(in_order).alias("previous"), F.lead("path").over(in_order).alias("following"))
    whole = near.where(~at_edge).union(edges.mapInArrow(_joined, known))
    return whole.withColumn("depth", (F.octet_length("path") / TURN).cast("int")).select(
        "path", "depth", "conv_id", "n_convs", F.lit(0).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), _saved(F.greatest("depth", F.lit(1)), F.col("depth")).alias("saved_tokens"), "ends_sha256", "before", "after",
        F.greatest("before", "after").alias("next"))


def _saved(first: Column, last: Column) -> Column:
    """Words saved by sharing the turns from ``first`` to ``last`` of a branch."""
    words = F.aggregate(F.sequence(first, last), F.lit(0).cast("long"), lambda total, turn: total + F.conv(
        F.hex(F.substring(F.col("path"), turn * TURN - 3, F.lit(4))), 16, 10).cast("long"))
    return F.when((F.col("n_convs") > 1) & (last >= first), (F.col("n_convs") - 1) * words).otherwise(0)


def _level(arriving: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth``, from the branches that end there or come down to it."""
    child = F.col("depth") > depth
    met = arriving.withColumn("saved_tokens", F.col("saved_tokens") + _saved(F.lit(depth + 1), F.col("depth") - 1)).groupBy(
        F.substring(F.col("path"), F.lit(1), F.lit(depth * TURN)).alias("path")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count_if(child).alias("n_children"),
        F.sum(F.when(child, F.col("n_leaves"))).alias("n_leaves"), F.sum(F.when(child, F.col("saved_tokens"))).alias("saved_tokens"),
        F.max(F.when(~child, F.col("ends_sha256"))).alias("ends_sha256"), F.min("before").alias("before"), F.min("after").alias("after"))
    own = _saved(F.lit(depth), F.lit(depth)) if depth else F.lit(0)
    return met.select("path", F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children", "n_leaves", (F.col("saved_tokens") + own).alias("saved_tokens"),
                      "ends_sha256", "before", "after", F.greatest("before", "after").alias("next"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: ``conv_id`` (the smallest of the conversations that begin with it), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` below it or itself, ``saved_tokens`` (words that its
    subtree saves against writing out every conversation) and ``ends_sha256`` (digest of the ids that end there).

    ``conversations`` may list ids without turns, which end at the root.  Without any conversation there is no node.
    """
    spark, folder = turns.sparkSession, new_folder(turns.sparkSession)
    branches(ended_together(conversation_paths(turns, conversations))).write.partitionBy("next").parquet(folder)
    depths = [row["next"] for row in spark.read.schema(_BRANCH).parquet(folder).select("next").distinct().collect()]
    waiting = set(depths) - {-1}
    while waiting:
        depth = max(waiting)
        arriving = spark.read.schema(_BRANCH).parquet(folder).where(F.col("next") == depth)
        above = stored(_level(arriving, depth))
        above.write.mode("append").partitionBy("next").parquet(folder)
        waiting = waiting - {depth} | {row["next"] for row in above.select("next").distinct().collect()} - {-1}
    # A path that ends where others go on has become part of the node there.
    found = spark.read.schema(_BRANCH).parquet(folder).where(F.col("depth") > F.col("next"))
    parents = found.where("n_children > 0").select(F.md5("path").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    parent = F.when(F.col("next") >= 0, F.md5(F.substring(F.col("path"), F.lit(1), F.col("next") * TURN)))
    nodes = found.withColumn("parent", parent).join(parents, "parent", "left").withColumn("at", F.explode(F.sequence(F.col("next") + 1, F.col("depth"))))
    lowest = F.col("at") == F.col("depth")
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.select(
        "conv_id", F.col("at").cast("long").alias("depth"),
        F.when(F.col("at") == F.col("next") + 1, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs", F.when(lowest, F.col("n_children")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("saved_tokens") + _saved(F.greatest("at", F.lit(1)), F.col("depth") - 1)).alias("saved_tokens"),
        F.when(lowest & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(nothing).alias("ends_sha256"))
