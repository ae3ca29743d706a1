"""Joining documents whose sets of word n-grams are alike (Jaccard similarity).

Multiple-global-order filtering, in the form of min-hash bands: put all n-grams in a random global order, and two sets of
similarity s start with the same n-gram with probability s.  Candidates must agree on this
under ``ORDERS`` different orders at once, which sets that merely share a common passage hardly ever
do.  As alike sets may fail too, the test is repeated with new orders until a pair that is
just alike enough passes at least once, but for a chance below ``MISS``.  Candidates that hang
together form a cell; links do not leave it, and within it every similarity is computed
exactly from the texts.

Documents with equal sets are one class and take part once.  A cell too large for one task is
cut into blocks, and each is checked by itself, together with the cell's first document, to which
nearly all near copies are alike.  Only documents that this leaves apart from the cell's largest group
are then compared with all blocks, so the work grows with the size of a group of near copies,
not with its square.

Words are runs of characters other than white space, with A-Z in lower case.  A text of
fewer than n words counts as one n-gram; one without words is linked with nothing.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.components import components
from soundcheck.llm.shared import keyed_texts, real_id, stored, text_key, text_slices
from soundcheck.llm.words import STEP, Words, distinct, mixed

#: Orders under which candidates must agree at once.
ORDERS = 6
#: Chance, for a pair just alike enough, not to become candidates.
MISS = 1e-8
#: Documents and bytes of text in a block of a cell, about, and texts (by bytes) that one task checks.
BLOCK_ROWS = 1500
BLOCK_BYTES = 16 << 20
TASK_BYTES = 16 << 20
SLICE_BYTES = 4 << 20


def _gram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    words = Words(texts, lower=True)
    grams = words.runs(n)
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= n:
            yield distinct(grams[first: last - n + 1])
        elif last > first:  # one n-gram of its own kind for each length
            short = words.hashes[first:last]
            while len(short) > 1:
                short = np.r_[mixed(short[:1] * STEP + short[1:2]), short[2:]]
            yield mixed(short + np.uint64(last - first))
        else:
            yield np.empty(0, np.uint64)


def _sketcher(n: int, likeness: Fraction) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    tests = math.ceil(math.log(MISS) / math.log(1 - float(likeness) ** ORDERS))
    orders = mixed(np.arange(1, tests * ORDERS + 1, dtype=np.uint64) * STEP) | np.uint64(1)

    def agree(grams: np.ndarray) -> np.ndarray:
        """One number per test: equal for sets with the same first n-gram under all its orders."""
        first = np.full(len(orders), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(grams), 256):
            np.minimum(first, (grams[at: at + 256, None] * orders).min(axis=0), out=first)
        total = np.arange(tests, dtype=np.uint64)
        for place in first.reshape(tests, ORDERS).T:
            total = mixed(total * STEP + place)
        return total.view(np.int64)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            sets = list(_gram_sets(part["text"], n))
            yield pa.record_batch([
                part["key"], pa.array([len(x) for x in sets], pa.int64()),
                pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
                pa.array([agree(x) if len(x) else None for x in sets], pa.list_(pa.int64())),
            ], names=["key", "size", "name", "tests"])

    return sketch


def _links(sets: list[np.ndarray], likeness: Fraction) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that are alike; similarities are exact."""
    size = np.array([len(x) for x in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    ends = np.flatnonzero(np.r_[grams[1:] != grams[:-1], True]) + 1
    end = np.repeat(ends, np.diff(np.r_[0, ends]))
    # For every member, the places of the same n-gram in later sets are (own place, end).
    mine = np.argsort(owner, kind="stable")
    bounds = np.r_[0, np.cumsum(size)]
    for i in range(len(sets) - 1):
        begin = mine[bounds[i]: bounds[i + 1]] + 1
        count = end[begin - 1] - begin
        begin, count = begin[count > 0], count[count > 0]
        if not len(count):
            continue
        at = np.arange(count.sum()) + np.repeat(begin - (np.cumsum(count) - count), count)
        common = np.bincount(owner[at], minlength=len(sets))
        other = np.flatnonzero(common)
        common = common[other]
        alike = common * likeness.denominator >= likeness.numerator * (size[i] + size[other] - common)
        yield i, other[alike]


def _checker(n: int, likeness: Fraction) -> Callable[[pa.Table], pa.Table]:
    def check(rows: pa.Table) -> pa.Table:
        """Smallest linked key of each document within its cell (or pair of blocks)."""
        rows = rows.combine_chunks().sort_by([("cell", "ascending"), ("one", "ascending"), ("two", "ascending"), ("key", "ascending")])
        key = rows["key"].to_numpy()
        part = np.stack([rows[c].to_numpy() for c in ("cell", "one", "two")])
        cuts = np.flatnonzero(np.r_[True, (part[:, 1:] != part[:, :-1]).any(axis=0), True])
        root = np.arange(len(key))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for first, last in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            sets = [x for batch in rows.slice(first, last - first).to_batches()
                    for piece in text_slices([batch], "text", SLICE_BYTES) for x in _gram_sets(piece["text"], n)]
            for i, others in _links(sets, likeness):
                for j in others.tolist():
                    a, b = top(first + i), top(first + j)
                    root[max(a, b)] = min(a, b)
        tops = np.array([top(i) for i in range(len(key))], dtype=np.int64)
        tied = tops != np.arange(len(key))
        return pa.table({"key": key[tied], "root": key[tops[tied]]})

    return check


def ngram_components(docs: DataFrame, n: int = 5, likeness: Fraction = Fraction(4, 5),
                     block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Per document: ``n_shingles``, the size of its set, and ``component_id``, the smallest
    ``doc_id`` that links of at least ``likeness`` lead to, its own included."""
    return _components(docs, n, likeness, block_rows).select(
        real_id(F.col("key")).alias("doc_id"), F.col("size").alias("n_shingles"), real_id(F.col("root")).alias("component_id"))


def _components(docs: DataFrame, n: int, likeness: Fraction, block_rows: int) -> DataFrame:
    """``key``, ``size`` and ``root`` of every row."""
    texts = keyed_texts(docs)
    sketches = stored(texts.mapInArrow(
        _sketcher(n, likeness), "key long, size long, name binary, tests array<long>"))
    classes = sketches.where("size > 0").groupBy("name").agg(F.min("key").alias("leader"))
    leaders = sketches.join(classes.select(F.col("leader").alias("key")), "key", "left_semi").dropDuplicates(["key"])
    tests = leaders.select("key", F.explode("tests").alias("test"))
    hubs = tests.groupBy("test").agg(F.min("key").alias("hub"), F.count(F.lit(1)).alias("many")).where("many > 1").drop("many")
    candidates = tests.join(hubs, "test").where("key != hub").select("key", "hub").distinct()
    tied = components(candidates)
    cells = tied.select(F.col("id").alias("key"), F.col("root").alias("cell")).union(tied.select("root", "root").distinct())
    members = stored(texts.dropDuplicates(["key"]).join(cells, "key"))
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / block_rows, F.sum(F.octet_length("text")) / BLOCK_BYTES))
    cut = members.groupBy("cell").agg(blocks.alias("blocks"))
    members = members.join(cut, "cell").withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def linked_within(rows: DataFrame) -> DataFrame:
        """Links between documents that have ``cell``, ``one`` and ``two`` in common."""
        return (
            rows.select("key", "text", "cell", "one", "two")
            .withColumn("task", F.pmod(F.xxhash64("cell", "one", "two"), F.lit(1 + size // TASK_BYTES)))
            .groupBy("task").applyInArrow(_checker(n, likeness), "key long, root long")
        )

    first = members.where((F.col("key") == F.col("cell")) & (F.col("blocks") > 1)).withColumn("own", F.col("block"))
    first = first.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).where("block != own").drop("own")
    none = F.lit(-1).cast("long").alias("two")
    links = stored(linked_within(members.union(first.select(members.columns)).select("*", F.col("block").alias("one"), none)))
    linked = components(links)
    # In cells of several blocks: documents outside the largest group may have links into other blocks.
    large = members.where("blocks > 1").join(linked.withColumnRenamed("id", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    groups = large.groupBy("cell", "root").agg(F.count(F.lit(1)).alias("many"))
    largest = groups.groupBy("cell").agg(F.max_by("root", F.struct("many", "root")).alias("largest"))
    apart = large.join(largest, "cell").where("root != largest").select("key", "text", "cell", "blocks", "block")
    apart = stored(apart)
    if not apart.isEmpty():
        parts = apart.groupBy("cell").agg(F.ceil(F.greatest(F.count(F.lit(1)) / block_rows, F.sum(F.octet_length("text")) / BLOCK_BYTES)).alias("parts"))
        part = F.pmod(F.xxhash64("key", F.lit(1)), F.col("parts"))
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
        searching = apart.join(parts, "cell").select("key", "text", "cell", every("blocks").alias("one"), part.alias("two"))
        searched = members.join(parts, "cell").select("key", "text", "cell", F.col("block").alias("one"), every("parts").alias("two"))
        both = searching.union(searched).dropDuplicates(["key", "cell", "one", "two"])
        linked = components(links.union(linked_within(both)))
    found = (
        sketches.select("key", "size", "name")
        .join(classes, "name", "left")
        .join(linked.withColumnRenamed("id", "leader"), "leader", "left")
    )
    return found.select("key", "size", F.coalesce("root", "leader", "key").alias("root"))


def one_per_component(docs: DataFrame, n: int = 5, likeness: Fraction = Fraction(4, 5)) -> DataFrame:
    """The rows of ``docs`` whose document has the smallest id of its component, with all their columns."""
    found = _components(docs, n, likeness, BLOCK_ROWS)
    dropped = found.where("root != key").select(F.col("key").alias("_dropped"))
    return docs.join(dropped, text_key(docs["doc_id"], docs["text"]) == dropped["_dropped"], "left_anti")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of ``documents`` whose sets of four-word shingles are at least 85 % alike."""
    return ngram_components(spark.read.parquet(f"{root}/documents.parquet"), n=4, likeness=Fraction(85, 100))
