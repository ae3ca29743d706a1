"""Packing documents into token sequences of a fixed length, as few as possible.

Each document is its token ids and one separator id.  Longer ones are cut into full
sequences, which need no packing; what remains, and all shorter documents, are items for a
grouping genetic algorithm.  Items are dealt into shards, and several islands search each
shard.  A solution is a list of sequences; the first ones come from best fit, longest item first, and from
filling one sequence after the other as full as one or two items can.  Crossover injects the best-filled sequences
of one parent whole into another, drops the sequences that now hold duplicates, and puts the
displaced items back by best fit.  Between rounds every island sends its elite on to the next.
A shard is done early when it uses no more sequences than its total length needs.

Null texts count as empty: the separator alone.  Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import random
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundcheck.llm.shared import keyed_texts, real_id, stored

#: Split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The one special token of the vocabulary; where a text holds it, it is a single id.
SPECIAL = {"<|endoftext|>": 50256}
SEPARATOR = 0

SHARD_ITEMS = 8_000
ISLANDS = 3
ROUNDS = 2
GENERATIONS = 4
POPULATION = 4

_PIECES = "key long, piece int, start long, length long, ids_crc32 long"
_SOLVED = "shard long, island int, sequences long, bins array<int>"


@lru_cache(maxsize=1)
def _encoder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)


def _cutter(size: int, folder: str | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(folder or os.environ["TOKENIZER_DIR"]).encode
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py(), allowed_special="all"), SEPARATOR], dtype="<u4")
                ends = range(len(ids) % size or size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size) if piece else 0
                    rows.append((key, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["key", "piece", "start", "length", "ids_crc32"])

    return cut


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]], size: int) -> list[list[int]]:
    """Put each item, in the given order, into the fullest bin with room for it; new bins as needed."""
    levels: dict[int, list[int]] = {}
    free = 0  # bit r is set when some bin has exactly r left
    for number, held in enumerate(bins):
        room = size - sum([lengths[i] for i in held])
        levels.setdefault(room, []).append(number)
        free |= 1 << room
    for item in items:
        length = lengths[item]
        fitting = free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = levels[room].pop()
            if not levels[room]:
                free ^= 1 << room
            bins[number].append(item)
        else:
            number, room = len(bins), size
            bins.append([item])
        levels.setdefault(room - length, []).append(number)
        free |= 1 << (room - length)
    return bins


def fullest_fit(falling: list[int], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """Bins filled one by one: the longest item left, then whichever one or two items fill its room best, until none fits.

    ``rng`` chooses among pairs that fill it alike.
    """
    left: dict[int, list[int]] = {}
    for item in falling:
        left.setdefault(lengths[item], []).append(item)
    present = sum(1 << length for length in left)  # bit n is set when an item of length n is left
    mirrored = sum(1 << (size - length) for length in left)  # the same, counted down from ``size``
    bins = []
    while present:
        held, room, chosen = [], size, [present.bit_length() - 1]
        while chosen:
            for length in chosen:
                held.append(left[length].pop())
                room -= length
                if not left[length]:
                    del left[length]
                    present ^= 1 << length
                    mirrored ^= 1 << (size - length)
            one = (present & ((1 << (room + 1)) - 1)).bit_length() - 1
            chosen = [one] if one > 0 else []
            shortest = (present & -present).bit_length() - 1
            for total in range(room, max(one, 2 * shortest - 1, 0), -1):
                firsts = present & (mirrored >> (size - total))  # lengths whose rest of ``total`` is there too
                if total % 2 == 0 and firsts >> (total // 2) & 1 and len(left[total // 2]) < 2:
                    firsts ^= 1 << (total // 2)
                if firsts:
                    some = firsts & ((1 << rng.randint(1, total)) - 1) or firsts
                    first = some.bit_length() - 1
                    chosen = [first, total - first]
                    break
        bins.append(held)
    return bins


def crossover(parent: list[list[int]], donor: list[list[int]], lengths: list[int], size: int, rng: random.Random) -> list[list[int]]:
    """``parent`` with about half of the donor's best-filled bins in it."""
    fill = sorted(donor, key=lambda held: -sum([lengths[i] for i in held]))
    injected = [held for held in fill[: max(1, len(fill) * 3 // 4)] if rng.random() < 0.6] or fill[:1]
    inside = {i for held in injected for i in held}
    kept, displaced = [list(held) for held in injected], []
    for held in parent:
        if inside.isdisjoint(held):
            kept.append(list(held))
        else:
            displaced += [i for i in held if i not in inside]
    displaced.sort(key=lambda i: -lengths[i])
    return best_fit(displaced, lengths, kept, size)


def evolve(lengths: list[int], size: int, elites: list[list[list[int]]], seed: int,
           generations: int = GENERATIONS, population: int = POPULATION) -> list[list[int]]:
    """The best solution found from the ``elites``, or from scratch."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // size)
    score = lambda bins: (len(bins), -sum([sum([lengths[i] for i in held]) ** 2 for held in bins]))
    falling = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    pool = list(elites) or [best_fit(falling, lengths, [], size)]
    best = min(pool, key=score)
    if len(best) <= least:
        return best
    while len(pool) < population:
        pool.append(fullest_fit(falling, lengths, size, rng))
    for _ in range(generations):
        pool.sort(key=score)
        if len(pool[0]) <= least:
            break
        half = pool[: max(2, population // 2)]
        pool = half + [crossover(*rng.sample(half, 2), lengths, size, rng) for _ in range(population - len(half))]
    return min(pool, key=score)


def _islander(size: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                elites = []
                for numbers in row["elites"]:
                    bins: dict[int, list[int]] = {}
                    for item, number in enumerate(numbers):
                        bins.setdefault(number, []).append(item)
                    elites.append(list(bins.values()))
                found = evolve(row["lengths"], size, elites, seed=hash((row["shard"], row["island"], turn)))
                numbers = np.empty(len(row["lengths"]), dtype=np.int32)
                for number, held in enumerate(found):
                    numbers[held] = number
                yield pa.record_batch([
                    pa.array([row["shard"]], pa.int64()), pa.array([row["island"]], pa.int32()),
                    pa.array([len(found)], pa.int64()), pa.array([numbers], pa.list_(pa.int32())),
                ], names=["shard", "island", "sequences", "bins"])

    return search


def pack_documents(docs: DataFrame, size: int = 2048, tokenizer_dir: str | None = None,
                   shard_items: int = SHARD_ITEMS, islands: int = ISLANDS, rounds: int = ROUNDS) -> DataFrame:
    """One row per piece: its document, number, first token and length there, the CRC-32 of its
    ids, and its place: ``sequence_id`` and ``offset``.

    ``tokenizer_dir`` holds the vocabulary on every machine; by default $TOKENIZER_DIR there.
    """
    pieces = stored(keyed_texts(docs).mapInArrow(_cutter(size, tokenizer_dir), _PIECES))
    items = pieces.where(F.col("length") < size)
    shards = 1 + items.count() // shard_items
    dealt = stored(
        # The row's own number deals out repeated rows as well.
        items.groupBy(F.pmod(F.xxhash64("key", "piece", F.monotonically_increasing_id()), F.lit(shards)).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("key", "piece", "start", "length", "ids_crc32"))).alias("items"))
    )
    searched = dealt.select("shard", F.col("items.length").alias("lengths"))
    none = F.array().cast("array<array<int>>")
    solved = None
    for turn in range(rounds):
        if solved is None:
            start = searched.withColumn("elites", none)
        else:
            start = searched.join(solved.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("island", "bins"))).alias("all")), "shard")
        start = start.withColumn("island", F.explode(F.array([F.lit(i) for i in range(islands)])))
        if solved is not None:  # an island goes on from its own elite and its neighbour's
            own, other = F.col("all")[F.col("island")]["bins"], F.col("all")[(F.col("island") + 1) % islands]["bins"]
            start = start.withColumn("elites", F.array(own, other))
        start = start.select("shard", "island", "lengths", "elites").repartition("shard", "island")
        solved = stored(start.mapInArrow(_islander(size, turn), _SOLVED))
    best = solved.groupBy("shard").agg(F.min_by("bins", F.struct("sequences", "island")).alias("bins"))
    placed = (
        dealt.join(best, "shard")
        .select("shard", F.explode(F.arrays_zip("items", "bins")).alias("at"))
        .select("at.items.*", (F.col("shard") * 2**32 + F.col("at.bins")).alias("sequence_id"))
    )
    return _with_offsets(placed).unionByName(
        pieces.where(F.col("length") == size)
        .withColumn("sequence_id", F.lit(2**62) + F.monotonically_increasing_id())
        .withColumn("offset", F.lit(0).cast("long"))
    ).select(real_id(F.col("key")).alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def _with_offsets(placed: DataFrame) -> DataFrame:
    before = Window.partitionBy("sequence_id").orderBy(F.col("length").desc(), "key", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
