"""Removing passages that repeat across documents.

A window is a run of consecutive words.  Words under a window that also starts earlier
(in a document with a smaller ``doc_id``, or earlier in the same one) are removed.

Each window has a minimiser, the smallest hash of any three neighbouring words in it.  Equal
windows have equal minimisers, so windows that follow each other and share one travel together,
as one packed string, to the minimiser's bucket.  There the windows are sorted and each one
but the earliest of its kind is marked.  Repeats within a slice of the input are marked
before anything travels, so a passage copied many times reaches its bucket once per slice.

Some minimisers, such as a phrase that most documents have, would fill more than a bucket.  They are
found in a sample of the documents, and their windows are dealt out by the hash of the whole
window instead, as hashes without their words.  The sample decides only where windows travel, never the result.

Null and empty texts have no words; ``doc_id`` must tell documents apart, and repeated rows
count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.shared import keyed_texts, real_id, stored, text_slices
from soundcheck.llm.words import Words

#: Neighbouring words that make up a minimiser.
SEED_WORDS = 3
#: Text that one slice of the input, and roughly one bucket, holds.
SLICE_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
#: Share of the documents in which frequent minimisers are looked for, and how many are dealt out at most.
SAMPLE = 0.005
FREQUENT = 100_000

_PACKED = "bucket int, packed binary, key long, start long, stop long"
_SPANS = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    done = 1
    while 2 * done <= width:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[: len(values) - (width - done)], values[width - done:])


def _spans(key: np.ndarray, place: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeated windows, sorted by key and place, as (key, first word, word after the last)."""
    if not len(key):
        return key, place, place
    new = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (place[1:] > place[:-1] + 1)])
    return key[new], place[new], place[np.r_[new[1:], len(key)] - 1] + window


def _later(first_hash: np.ndarray, second_hash: np.ndarray, key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Indices of the windows whose words also start earlier."""
    order = np.argsort(first_hash, kind="stable")
    same = first_hash[order[1:]] == first_hash[order[:-1]]
    order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
    order = order[np.lexsort((place[order], key[order], second_hash[order], first_hash[order]))]
    if not len(order):
        return order
    new = np.r_[True, (first_hash[order[1:]] != first_hash[order[:-1]]) | (second_hash[order[1:]] != second_hash[order[:-1]])]
    earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return order[(key[order] != key[earliest]) | (place[order] != place[earliest])]


def _minimisers(window: int, slice_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many windows each minimiser has, by slice."""
        for part in text_slices(batches, "text", slice_bytes):
            words = Words(part["text"])
            at = np.flatnonzero(words.whole(window))
            low, windows = np.unique(_lowest(words.runs(SEED_WORDS), window - SEED_WORDS + 1)[at] if len(at) else at, return_counts=True)
            yield pa.record_batch([pa.array(low.astype(np.uint64).view(np.int64)), pa.array(windows, pa.int64())], names=["minimiser", "windows"])

    return count


def frequent_minimisers(texts: DataFrame, window: int, buckets: int, slice_bytes: int = SLICE_BYTES, sample: float = SAMPLE) -> np.ndarray:
    """Minimisers of more windows than a bucket should hold, sorted; at most ``FREQUENT``, the most frequent ones."""
    if buckets == 1:
        return np.empty(0, np.uint64)
    counted = texts.sample(sample, seed=1).mapInArrow(_minimisers(window, slice_bytes), "minimiser long, windows long")
    seen = stored(counted.groupBy("minimiser").agg(F.sum("windows").alias("windows")))
    total = seen.agg(F.sum("windows")).first()[0] or 0
    most = seen.where(F.col("windows") > max(1, total // buckets)).orderBy(F.col("windows").desc(), "minimiser").limit(FREQUENT)
    return np.sort(np.array([row["minimiser"] for row in most.collect()], np.int64).view(np.uint64))


def _blobs(bucket: np.ndarray, blob: Callable[[int, int], bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The buckets in a sorted array, and what ``blob`` makes of each one's range."""
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True]) if len(bucket) else np.zeros(1, np.int64)
    return bucket[edges[:-1]], [blob(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _packer(window: int, buckets: int, slice_bytes: int, frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for part in text_slices(batches, "text", slice_bytes):
            words = Words(part["text"])
            whole = words.whole(window)
            at = np.flatnonzero(whole)
            if not len(at):
                continue
            keys = part["key"].to_numpy()
            text = np.searchsorted(words.first, at, side="right") - 1
            key, place = keys[text], at - words.first[text]
            first_hash, second_hash = words.runs(window)[at], words.runs(window, 1)[at]
            repeated = _later(first_hash, second_hash, key, place)
            repeated = repeated[np.lexsort((place[repeated], key[repeated]))]
            span_key, start, stop = _spans(key[repeated], place[repeated], window)
            travels = np.ones(len(at), dtype=bool)
            travels[repeated] = False
            low = _lowest(words.runs(SEED_WORDS), window - SEED_WORDS + 1)[at]
            alone = travels & np.isin(low, frequent)
            travels &= ~alone

            # Windows of frequent minimisers: a negative count, then both hashes, keys and places.
            own = (first_hash[alone] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(own, kind="stable")
            columns = [x[alone][order] for x in (first_hash, second_hash, key, place)]
            own, prints = _blobs(own[order], lambda a, b: squeeze(b"".join([np.int64(a - b).tobytes(), *[x[a:b].tobytes() for x in columns]])))

            at, key, place, low = at[travels], key[travels], place[travels], low[travels]
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (low[1:] != low[:-1])][: len(at)])
            last = np.r_[new[1:], len(at)] - 1
            begin, end = words.starts[at[new]], words.ends[at[last[: len(new)]] + window - 1]
            bucket = (low[new] % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            begin, end, key, place = begin[order], end[order], key[new][order], place[new][order]
            data = words.data.tobytes()
            bucket, packed = _blobs(bucket[order], lambda a, b: squeeze(b"".join([
                np.int64(b - a).tobytes(), key[a:b].tobytes(), place[a:b].tobytes(), (end[a:b] - begin[a:b]).tobytes(),
                *[data[x:y] for x, y in zip(begin[a:b].tolist(), end[a:b].tolist())],
            ])))
            n, m = len(packed) + len(prints), len(span_key)
            yield pa.record_batch([
                pa.array(np.r_[bucket, own, (span_key % buckets).astype(np.int32)]),
                pa.array(packed + prints + [None] * m, pa.binary()),
                *[pa.concat_arrays([pa.nulls(n, pa.int64()), pa.array(x, pa.int64())]) for x in (span_key, start, stop)],
            ], names=["bucket", "packed", "key", "start", "stop"])

    return pack


def _marker(window: int) -> Callable[[pa.Table], pa.Table]:
    def mark(bucket: pa.Table) -> pa.Table:
        """Spans of the bucket's repeated windows, and the spans found before."""
        found = []
        open_up = zstandard.ZstdDecompressor().decompress
        for packed in bucket["packed"].drop_null():
            raw = open_up(packed.as_py())
            n = int(np.frombuffer(raw, np.int64, 1)[0])
            if n < 0:
                hashes, rows = np.frombuffer(raw, np.uint64, -2 * n, 8).reshape(2, -n), np.frombuffer(raw, np.int64, -2 * n, 8 - 16 * n).reshape(2, -n)
                found.append((*hashes, *rows))
                continue
            key, place, size = np.frombuffer(raw, np.int64, 3 * n, 8).reshape(3, n)
            bounds = np.r_[0, np.cumsum(size)]
            text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(bounds), pa.py_buffer(raw)[8 + 24 * n:]])
            words = Words(text)
            at = np.flatnonzero(words.whole(window))
            run = np.searchsorted(words.first, at, side="right") - 1
            found.append((words.runs(window)[at], words.runs(window, 1)[at], key[run], place[run] + at - words.first[run]))
        known = bucket.filter(pc.is_valid(bucket["key"])).select(["key", "start", "stop"]).cast(_SPANS)
        if not found:
            return known
        first_hash, second_hash, key, place = (np.concatenate(x) for x in zip(*found))
        later = _later(first_hash, second_hash, key, place)
        later = later[np.lexsort((place[later], key[later]))]
        new = [pa.array(x, pa.int64()) for x in _spans(key[later], place[later], window)]
        return pa.concat_tables([known, pa.table(new, schema=_SPANS)])

    return mark


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, "text", SLICE_BYTES):
        kept, total, removed = [], [], []
        for text, spans in zip(part["text"].to_pylist(), part["spans"].to_pylist()):
            words = text.encode().split()
            total.append(len(words))
            if spans:
                stays = np.ones(len(words), dtype=bool)
                for span in spans:
                    stays[span["start"]: span["stop"]] = False
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([
            part["key"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()),
        ], names=["key", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, window: int = 20, bucket_bytes: int = BUCKET_BYTES,
                             slice_bytes: int = SLICE_BYTES, sample: float = SAMPLE) -> DataFrame:
    """Each document with its words outside repeated windows, joined by single spaces, as
    ``text``, and the numbers of words read (``n_words``) and removed (``n_removed``)."""
    texts = keyed_texts(docs)
    # Windows overlap, so the packed strings are about three times as long as the texts.
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + 3 * size // bucket_bytes
    frequent = frequent_minimisers(texts, window, buckets, slice_bytes, sample)
    spans = (
        texts.mapInArrow(_packer(window, buckets, slice_bytes, frequent), _PACKED)
        .groupBy("bucket").applyInArrow(_marker(window), "key long, start long, stop long")
        .groupBy("key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    kept = texts.join(spans, "key", "left").mapInArrow(_keep, "key long, n_words long, n_removed long, text string")
    return kept.select(real_id(F.col("key")).alias("doc_id"), "n_words", "n_removed", "text")


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each of the ``documents`` after repeated 20-word passages go, as a digest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
