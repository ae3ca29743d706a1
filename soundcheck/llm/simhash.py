"""Groups of near copies by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of the document's word
shingles.  Alike documents differ in few bits, and two fingerprints link when they differ in
at most two.

Candidates come from the pigeonring principle.  Put the bits on a ring of five segments.  If
two fingerprints differ in at most two bits, then from some segment on every chain of
consecutive segments stays within its share of the two: the first two segments are equal, the
first four differ in at most one bit.  So the first two and one of the next two are equal, and
documents can meet under these three segments.  Pairs that meet must pass the chain's budgets before
all bits are compared.

Where more than ``CROWD`` fingerprints meet, as in large groups of copies, they are not paired:
each goes to all fingerprints one bit away, and those that find each other there differ in at
most two.  This finds the same links with work in proportion to the group.

A text with fewer words than a shingle counts as one shingle.  Null texts, empty ones and those
without words have fingerprint zero, which is linked like any other.  Documents with equal
fingerprints take part once, and repeated rows come out repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.components import components
from soundcheck.llm.shared import keyed_texts, real_id, stored, text_slices

DIFFERENT_BITS = 2
HASH_SEED = 42
#: First bit of each segment on the ring, and the end.
SEGMENTS = (0, 13, 26, 39, 52, 64)
#: Fingerprints that may meet under one key and still be compared in pairs.
CROWD = 32
SLICE_BYTES = 4 << 20


def fingerprint(words: list[bytes], n: int) -> int:
    """Bits set in over half of the hashes of the ``n``-word shingles, repeats included."""
    if not words:
        return 0
    text, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - n + 1)
    places = zip(starts[:count].tolist(), ends[-count:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(text[a:b], HASH_SEED) for a, b in places], dtype="<u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):
        votes += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def _fingerprinter(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            prints = [fingerprint(text.as_buffer().to_pybytes().lower().split(), n) for text in part["text"]]
            yield pa.record_batch([part["key"], pa.array(np.array(prints, np.uint64).view(np.int64))], names=["key", "print"])

    return sign


def _mask(*segments: int) -> int:
    """The bits of the given segments, counted around the ring, as a signed 64-bit number."""
    spans = [(SEGMENTS[s % 5], SEGMENTS[s % 5 + 1]) for s in segments]
    bits = sum((1 << stop) - (1 << start) for start, stop in spans)
    return bits - (1 << 64) if bits >> 63 else bits


#: Where a chain starts, and the three segments that must be equal there.
CHAINS = [(start, _mask(start, start + 1, start + third)) for start in range(5) for third in (2, 3)]


def _within_budget(difference: Column, start: Column) -> Column:
    """Whether, from segment ``start`` on, chains of three, four and five segments keep to their share."""
    def holds(first: int) -> Column:
        chains = [(_mask(*range(first, first + length)), DIFFERENT_BITS * length // 5) for length in (3, 4, 5)]
        return reduce(Column.__and__, [F.bit_count(difference.bitwiseAND(F.lit(mask))) <= most for mask, most in chains])

    return reduce(lambda found, first: found.when(start == first, holds(first)), range(1, 5), F.when(start == 0, holds(0)))


def _nearby(value: Column, equal: Column) -> Column:
    """The fingerprint and all that differ from it in one bit outside the mask ``equal``."""
    bits = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    free = F.filter(F.array(*[F.lit(b).cast("long") for b in bits]), lambda bit: bit.bitwiseAND(equal) == 0)
    return F.array_append(F.transform(free, lambda bit: value.bitwiseXOR(bit)), value)


def links(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs that connect all distinct fingerprints ``print`` which differ in at most two bits.

    Each fingerprint has a number ``leader``; pairs are of these.
    """
    chains = F.array(*[F.struct(F.lit(start).alias("start"), F.lit(mask).alias("equal")) for start, mask in CHAINS])
    met = (
        prints.select("print", "leader", F.explode(chains).alias("chain"))
        .select("print", "leader", "chain.start", "chain.equal", F.col("print").bitwiseAND(F.col("chain.equal")).alias("shared"))
    )
    place = ["equal", "shared"]
    together = met.groupBy(*place).agg(F.count(F.lit(1)).alias("many")).where("many > 1")
    met = met.join(together, place)
    few = met.where(F.col("many") <= crowd)
    other = few.select(*place, F.col("print").alias("print_2"), F.col("leader").alias("leader_2"))
    difference = F.col("print").bitwiseXOR(F.col("print_2"))
    pairs = (
        few.join(other, place)
        .where((F.col("leader_2") < F.col("leader")) & _within_budget(difference, F.col("start")) & (F.bit_count(difference) <= DIFFERENT_BITS))
        .select("leader", "leader_2")
    )
    crowded = met.where(F.col("many") > crowd).select("leader", F.explode(_nearby(F.col("print"), F.col("equal"))).alias("point"))
    hubs = crowded.groupBy("point").agg(F.min("leader").alias("leader_2"))
    around = crowded.join(hubs, "point").where("leader_2 < leader").select("leader", "leader_2")
    return pairs.union(around).distinct()


def simhash_components(docs: DataFrame, n: int = 5, crowd: int = CROWD) -> DataFrame:
    """Per document: its ``fingerprint`` as 16 hexadecimal digits, from shingles of ``n`` words, and ``component_id``,
    the smallest ``doc_id`` that links lead to, its own included."""
    signed = stored(keyed_texts(docs).mapInArrow(_fingerprinter(n), "key long, print long"))
    leaders = stored(signed.groupBy("print").agg(F.min("key").alias("leader")))
    roots = leaders.join(components(links(leaders, crowd)).withColumnRenamed("id", "leader"), "leader", "left")
    return signed.join(roots, "print").select(
        real_id(F.col("key")).alias("doc_id"),
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        real_id(F.coalesce("root", "leader")).alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of three-word shingles, and their groups, of all ``documents``."""
    return simhash_components(spark.read.parquet(f"{root}/documents.parquet"), n=3)
