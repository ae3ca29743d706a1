"""Finding training documents that contain test items of a benchmark.

The test items form a BM25 inverted index, and every passage of every document is a query.
Scores are fractions of the score an item gives itself, so one threshold serves short and
long items.  The search is block-max WAND, for many passages at once: terms carry their
highest score over all items and over each block of items; passages, then blocks, whose
highest scores cannot add up to the threshold are skipped, and only items of the blocks left
are scored.  No item above the threshold is missed.

Retrieved items are then verified in the passage: which of the item's words lie under a run of
five words that the passage has too, in the question and in the answer (its last sentence).
An answer too short for such a run is looked for word by word where the question ends.  An item
also counts as found when enough of question and answer together is there.

Shorter items are looked for as they are: three or four words wherever they follow each other, one or
two words only as a whole document, as they stand in many others by chance.  Null and empty texts match
nothing.  All items are searched for in one pass over the documents.  Words are letters and digits, in upper and lower case alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.shared import keyed_texts, real_id, stored, text_key, text_slices
from soundcheck.llm.words import PUNCTUATION, Words, distinct

#: Items per index, of like length, and items searched for in one pass, which bounds what a task holds.
INDEX_ITEMS = 2_000
PASS_ITEMS = 100_000
BLOCK_ITEMS = 4
SLICE_BYTES = 4 << 20
RUN = 5
#: Fewest words that are looked for inside other text.
LEAST_INSIDE = 3

K1, B = 1.2, 0.75

_MATCHES = "key long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass
class Index:
    """``terms`` sorted, with the ``highest`` score of each over all items; its postings lie from ``first`` on: ``blocks``
    that it occurs in and its highest score there; per item, in order of blocks: its terms, their scores, its
    runs of words, how many of its words are the question, and the words of its answer."""

    terms: np.ndarray
    highest: np.ndarray
    first: np.ndarray
    blocks: np.ndarray
    block_highest: np.ndarray
    ids: list[int]
    items: list[tuple[np.ndarray, np.ndarray]]
    runs: list[np.ndarray]
    question: list[int]
    answers: list[np.ndarray]
    longest: int


def _words(texts: pa.Array) -> Words:
    """Bare words; upper and lower case are alike in every script, and so are ß and SS."""
    folded = [text.decode(errors="surrogateescape").casefold().encode(errors="surrogateescape") for text in texts.cast(pa.binary()).to_pylist()]
    return Words(pa.array(folded, pa.binary()), PUNCTUATION)


def build_index(items: list[tuple[int, str]]) -> Index | None:
    """The index of (item_id, text) pairs; None when no item has enough words."""
    texts = [text or "" for _, text in items]
    words = _words(pa.array(texts, pa.string()))
    answers = Words(pa.array([re.split(r"(?<=[.?!:])\s+|\n", t.strip())[-1] for t in texts], pa.string()), PUNCTUATION)
    count, answer = np.diff(words.first), np.diff(answers.first)
    kept = np.flatnonzero(count >= RUN)
    if not len(kept):
        return None
    bags = [np.unique(words.hashes[words.first[i]: words.first[i + 1]], return_counts=True) for i in kept]
    terms, seen = np.unique(np.concatenate([bag for bag, _ in bags]), return_counts=True)
    idf = np.log(1 + (len(kept) - seen + 0.5) / (seen + 0.5))
    mean = count[kept].mean()
    scored = []
    for i, (bag, tf) in zip(kept, bags):
        at = np.searchsorted(terms, bag)
        score = idf[at] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * count[i] / mean))
        scored.append((at, score / score.sum()))
    order = np.argsort(count[kept], kind="stable")  # items of like length make tight blocks
    count_blocks = -(-len(kept) // BLOCK_ITEMS)
    place = np.concatenate([scored[j][0] * count_blocks + i // BLOCK_ITEMS for i, j in enumerate(order)])
    score = np.concatenate([scored[j][1] for j in order]) * (1 + 1e-6)
    by_place = np.argsort(place, kind="stable")
    place, score = place[by_place], score[by_place]
    new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    term_of, blocks = np.divmod(place[new], count_blocks)
    block_highest = np.maximum.reduceat(score, new)
    postings = np.searchsorted(term_of, np.arange(len(terms) + 1))
    runs, first = words.runs(RUN), words.first
    question = [int(count[kept[j]] - min(answer[kept[j]], count[kept[j]])) for j in order]
    return Index(
        terms, np.maximum.reduceat(block_highest, postings[:-1]), postings, blocks, block_highest, [items[kept[j]][0] for j in order], [scored[j] for j in order],
        [runs[first[kept[j]]: first[kept[j] + 1] - RUN + 1] for j in order],
        question, [words.hashes[first[kept[j]] + asked: first[kept[j] + 1]] for j, asked in zip(order, question)], int(count.max()),
    )


def search(index: Index, passage: np.ndarray, term: np.ndarray, threshold: float) -> Iterator[tuple[int, int, float]]:
    """(passage, item, score) of every item at or above ``threshold``.

    ``passage`` and ``term``: the distinct terms of the passages, sorted by passage.
    """
    if not len(passage):
        return
    start = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    able = np.add.reduceat(index.highest[term], start) >= threshold
    stays = np.repeat(able, np.diff(np.r_[start, len(passage)]))
    passage, term = passage[stays], term[stays]
    if not len(passage):
        return
    start = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    stop = np.r_[start[1:], len(passage)]
    count_blocks = -(-len(index.ids) // BLOCK_ITEMS)
    for step in range(0, len(start), 2_000):  # bounds the memory of passages times blocks
        first, last = start[step], stop[min(step + 2_000, len(start)) - 1]
        begin, size = index.first[term[first:last]], np.diff(index.first)[term[first:last]]
        row = np.repeat(np.arange(len(start[step: step + 2_000])), np.diff(np.r_[start[step: step + 2_000], last]))
        posting = np.arange(size.sum()) + np.repeat(begin - (np.cumsum(size) - size), size)
        met = np.repeat(row, size) * count_blocks + index.blocks[posting]
        bound = np.bincount(met, index.block_highest[posting], minlength=(row[-1] + 1) * count_blocks).reshape(-1, count_blocks)
        for row, block in zip(*np.nonzero(bound >= threshold)):
            a, b = start[step + row], stop[step + row]
            for item in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(index.ids))):
                terms, scores = index.items[item]
                score = float(scores[np.isin(terms, term[a:b], assume_unique=True)].sum())
                if score >= threshold:
                    yield int(passage[a]), item, score


def _covered(index: Index, item: int, hashes: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Which words of an item a passage has; ``hashes`` and ``runs`` are the passage's."""
    shared = np.flatnonzero(np.isin(index.runs[item], runs))
    covered = np.zeros(len(index.runs[item]) + RUN - 1, dtype=bool)
    covered[(shared[:, None] + np.arange(RUN)).ravel()] = True
    question, answer = index.question[item], index.answers[item]
    if len(shared) and len(answer) < RUN:  # a changed word before it leaves no run to hold it
        after = np.flatnonzero(runs == index.runs[item][shared[-1]]) + RUN
        reach = max(0, question - shared[-1] - RUN) + len(answer) + RUN
        near = after[:, None] + np.arange(reach)
        covered[question:] |= np.isin(answer, hashes[near[near < len(hashes)]])
    return covered


class Benchmark:
    """What one pass over the documents looks for: indexes of items of like length, and short items as they are."""

    def __init__(self, items: list[tuple[int, str]]):
        words = _words(pa.array([text or "" for _, text in items], pa.string()))
        count = np.diff(words.first)
        order = [i for i in np.argsort(count, kind="stable").tolist() if count[i] >= RUN]
        parts = (order[at: at + INDEX_ITEMS] for at in range(0, len(order), INDEX_ITEMS))
        self.indexes = [build_index([items[i] for i in part]) for part in parts]
        self.short: dict[int, dict[int, list[int]]] = {}
        for length in range(1, RUN):
            runs = words.runs(length)
            for i in np.flatnonzero(count == length):
                self.short.setdefault(length, {}).setdefault(int(runs[words.first[i]]), []).append(items[i][0])


def _matches_in(words: Words, index: Index, threshold: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """(text, item, score, share of the question, share of the answer) for the verified passages of many texts."""
    half = max(index.longest, 32)  # passages are two halves long and start at each half, so one holds any item whole
    halves = -(-np.diff(words.first) // half)
    base = np.cumsum(halves) - halves
    at = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = np.flatnonzero(index.terms[at] == words.hashes)
    text = np.searchsorted(words.first, known, side="right") - 1
    place = (known - words.first[text]) // half
    own = distinct((base[text] + place) * len(index.terms) + at[known])
    own_passage, term = np.divmod(own, len(index.terms))
    first_half = np.zeros(int(halves.sum()) + 1, dtype=bool)
    first_half[base] = True
    also = ~first_half[own_passage]
    pairs = distinct(np.r_[own, own[also] - len(index.terms)])
    passage, term = np.divmod(pairs, len(index.terms))
    runs = words.runs(RUN)
    for number, item, score in search(index, passage, term, threshold):
        doc = int(np.searchsorted(base, number, side="right")) - 1
        begin = words.first[doc] + (number - base[doc]) * half
        end = min(begin + 2 * half, words.first[doc + 1])
        covered = _covered(index, item, words.hashes[begin:end], runs[begin: max(begin, end - RUN + 1)])
        question, answer = covered[: index.question[item]], covered[index.question[item]:]
        found = (float(question.mean()) if len(question) else float(answer.mean()), float(answer.mean()) if len(answer) else 1.0)
        if found[0] >= overlap and found[1] >= overlap / 2 or covered.mean() >= overlap:
            yield doc, index.ids[item], score, *found


def _short_in(words: Words, length: int, known: dict[int, list[int]]) -> Iterator[tuple[int, int, float, float, float]]:
    """The same for items of ``length`` words, which must be there as they are."""
    runs = words.runs(length)
    for at in np.flatnonzero(np.isin(runs, np.fromiter(known, np.uint64)) & words.whole(length)):
        doc = int(np.searchsorted(words.first, at, side="right")) - 1
        if length >= LEAST_INSIDE or words.first[doc + 1] - words.first[doc] == length:
            for item in known[int(runs[at])]:
                yield doc, item, 1.0, 1.0, 1.0


def _finder(benchmark: Benchmark, threshold: float, overlap: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            words = _words(part["text"])
            if not len(words.hashes):
                continue
            keys, best = part["key"].to_numpy(), {}
            found = [_matches_in(words, index, threshold, overlap) for index in benchmark.indexes]
            found += [_short_in(words, length, known) for length, known in benchmark.short.items()]
            for doc, item, *values in chain(*found):
                match = (int(keys[doc]), item)
                best[match] = max(best.get(match, (0.0,)), tuple(values))
            rows = [(*match, *values) for match, values in best.items()]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.record_batch([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)],
                                  names=["key", "item_id", "score", "question_overlap", "answer_overlap"])

    return find


def find_test_items(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """Documents with the test items they contain: ``doc_id``, ``item_id``, the BM25 ``score`` as
    a fraction of the item's own, and the shares of its question and answer found.

    ``overlap`` of the question and half that of the answer must be found, or ``overlap`` of both together.
    """
    found = _matches(docs, items, threshold, overlap)
    return found.select(real_id(F.col("key")).alias("doc_id"), "item_id", "score", "question_overlap", "answer_overlap")


def without_test_items(docs: DataFrame, items: DataFrame, threshold: float = 0.5, overlap: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain none of the ``items``, with all their columns."""
    found = stored(_matches(docs, items, threshold, overlap).select(F.col("key").alias("_dropped")).distinct())
    return docs.join(found, text_key(docs["doc_id"], docs["text"]) == found["_dropped"], "left_anti")


def _matches(docs: DataFrame, items: DataFrame, threshold: float, overlap: float) -> DataFrame:
    texts, found = keyed_texts(docs), None
    numbered = items.select("item_id", "text").where(F.col("item_id").isNotNull())
    groups = 1 + numbered.count() // PASS_ITEMS
    for group in range(groups):  # each holds a bounded number of items
        rows = numbered.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).collect()
        hits = texts.mapInArrow(_finder(Benchmark([(r["item_id"], r["text"]) for r in rows]), threshold, overlap), _MATCHES)
        found = hits if found is None else found.union(hits)
    return found


def documents_with_test_items(spark: SparkSession, root: str) -> DataFrame:
    """Which ``documents`` contain which items of ``benchmark``."""
    return find_test_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
