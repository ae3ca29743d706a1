"""Reordering documents so that a model learns to fill in a missing middle.

Two cuts, drawn from the document's id, part a text into prefix, middle and suffix.  The output
begins with prefix and suffix and ends with the middle, each after a mark of its own; some
documents put the suffix first, and some stay plain.

Reordering only displaces bytes.  For a whole batch of texts, the cuts say where the displacement
changes; these differences, added up, give the displacement of every byte, and one scatter writes
all outputs.  The way back finds the marks in the outputs and gathers the bytes from there.

Texts are cut between code points.  Null texts count as empty.  Empty texts, and those that
already hold one of the marks, stay plain.  Repeated rows come out repeated; rows without an id
are all cut as if their id were an empty string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.shared import text_slices

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Percentage of documents that stay plain, and of the others that put the suffix first.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
SLICE_BYTES = 4 << 20

#: Order of the parts (0 prefix, 1 suffix, 2 middle) in the output of each form.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}

_ARRANGED = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, output string"


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes and where each begins, with one more entry at the end."""
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.empty(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def _strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers[1:]).cast(pa.string())


def _shifts(starts: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Displacement of each of ``size`` bytes, whose parts start at ``starts``, in order, and go to ``targets``."""
    shift = targets - starts
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, np.diff(shift, prepend=0))
    return np.cumsum(change[:-1])


def _draws(doc_ids: pa.Array, seed: int) -> np.ndarray:
    """Four 32-bit numbers for each document."""
    names = [f"{seed}:{'' if i is None else i}".encode() for i in doc_ids.to_pylist()]
    return np.frombuffer(b"".join([hashlib.sha256(x).digest()[:16] for x in names]), ">u4").astype(np.int64).reshape(-1, 4)


def _arranger(marks: Sequence[str], seed: int, plain_percent: int, suffix_first_percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    signs = [np.frombuffer(m.encode(), np.uint8) for m in marks]
    sign_size = np.array([len(x) for x in signs])

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", SLICE_BYTES):
            texts = pc.fill_null(part["text"], "")
            data, bounds = _bytes(texts)
            letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            first = np.searchsorted(letters, bounds)
            count = np.diff(first)
            draws = _draws(part["doc_id"], seed)
            cuts = np.sort(draws[:, :2] % (count[:, None] + 1), axis=1)
            plain = (count == 0) | (draws[:, 2] % 100 >= 100 - plain_percent)
            for mark in marks:
                plain |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            suffix_first = draws[:, 3] % 100 < suffix_first_percent

            cuts[plain] = count[plain, None]  # all of a plain text is prefix
            begin, (one, two) = bounds[:-1], letters[first[:-1, None] + cuts].T
            sizes = np.stack([one - begin, bounds[1:] - two, two - one], axis=1)
            marked = np.where(plain[:, None], 0, sign_size)
            ends = np.cumsum((sizes + marked).sum(axis=1))
            # Where each part begins in the output, its mark aside.
            place = (ends - (sizes + marked).sum(axis=1))[:, None] + marked
            for form, chosen in (("psm", ~suffix_first), ("spm", suffix_first)):
                before = np.zeros(len(place), np.int64)
                for which in ORDERS[form]:
                    place[chosen, which] += before[chosen]
                    before += sizes[:, which] + marked[:, which]

            out = np.empty(int(ends[-1]), np.uint8)
            starts, targets = np.stack([begin, one, two], axis=1).ravel(), place[:, [0, 2, 1]].ravel()
            out[np.arange(len(data)) + _shifts(starts, targets, len(data))] = data
            for which, sign in enumerate(signs):
                out[(place[~plain, which] - len(sign))[:, None] + np.arange(len(sign))] = sign
            form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
            yield pa.record_batch([
                part["doc_id"], pa.array(count, pa.int64()), pa.array(form.tolist(), pa.string()),
                pa.array(cuts[:, 0], pa.int64(), mask=plain), pa.array(cuts[:, 1] - cuts[:, 0], pa.int64(), mask=plain),
                _strings(out, np.append(0, ends)),
            ], names=["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"])

    return arrange


def _restorer(marks: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    sign_size = np.array([len(m.encode()) for m in marks])

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "output", SLICE_BYTES):
            data, bounds = _bytes(part["output"])
            begin, end = bounds[:-1], bounds[1:]
            forms = np.array(part["form"].to_pylist())
            plain = forms == "plain"
            found = np.stack([pc.find_substring(part["output"].cast(pa.binary()), m.encode()).to_numpy() for m in marks], axis=1)
            start, stop = begin[:, None] + found + sign_size, np.repeat(end[:, None], 3, axis=1)
            for form, order in ORDERS.items():
                chosen = forms == form
                for which, following in zip(order, order[1:]):  # a part ends where the next mark begins
                    stop[chosen, which] = (begin + found[:, following])[chosen]
            start[plain], stop[plain] = np.stack([begin, end, end], axis=1)[plain], end[plain, None]
            start, size = start[:, [0, 2, 1]], (stop - start)[:, [0, 2, 1]]  # prefix, middle, suffix
            ends = np.cumsum(size.sum(axis=1))
            total = int(ends[-1])
            own = (np.cumsum(size) - size.ravel())
            text = data[np.arange(total) + _shifts(own, start.ravel(), total)]
            rest = [part[name] for name in part.schema.names]
            yield pa.record_batch([*rest, _strings(text, np.append(0, ends))], names=[*part.schema.names, "text"])

    return restore


def fill_in_middle(docs: DataFrame, marks: Sequence[str] = MARKS, seed: int = 1, plain_percent: int = PLAIN_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id``, ``n_chars`` of its text, ``form`` ("plain", "psm" for prefix,
    suffix, middle, or "spm" for suffix, prefix, middle), ``prefix_chars``, ``middle_chars`` and ``output``.

    ``marks`` go before prefix, suffix and middle.  Each must begin with a character, and end with one, that it
    and the others hold nowhere else, so that none can arise where a part meets a mark.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    return texts.mapInArrow(_arranger(marks, seed, plain_percent, suffix_first_percent), _ARRANGED)


def restored(arranged: DataFrame, marks: Sequence[str] = MARKS) -> DataFrame:
    """The rows of ``fill_in_middle`` with the original ``text``, made from ``output`` and ``form`` alone."""
    return arranged.mapInArrow(_restorer(marks), f"{_ARRANGED}, text string")


def document_middles(spark: SparkSession, root: str) -> DataFrame:
    """How each of the ``documents`` is cut, with digests of its output and of the text restored from it."""
    rows = restored(fill_in_middle(spark.read.parquet(f"{root}/documents.parquet")))
    return rows.select("doc_id", F.col("n_chars").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
