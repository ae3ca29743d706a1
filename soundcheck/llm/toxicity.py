"""Scoring documents for toxicity, and finding the sentences that make them toxic.

Labels are known for whole documents only.  In multiple-instance learning a document is
toxic when at least one of its sentences is: with sentence scores p, its score is the
noisy-or 1 - (1 - p1)(1 - p2)...  Training fits the weights of word parts so that these
document scores match the labels, which also teaches the model which sentences are to blame.

Word parts are whole words and their beginnings and ends, so inflected forms of a word that
offends are recognised as well.  A part counts once in a sentence, in training as in scoring, and
sentences without any known part count as often as they occur.  Null and empty texts have no sentences and get the score of
a sentence without words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundcheck.llm.shared import keyed_texts, real_id, stored

#: Labelled documents to learn from, at most: so many with each label.
SAMPLE_PER_LABEL = 3_000
#: Word parts in the model, at most (the most telling ones), and labelled documents that a part must occur in.
PARTS = 30_000
LEAST_DOCUMENTS = 4

_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n+")
_WORD = re.compile(r"\w+")


def word_parts(word: str) -> set[str]:
    """The word in ^$, its beginnings of 4 to 6 letters and its ends of 4 to 5."""
    return {f"^{word}$", *(f"^{word[:n]}" for n in (4, 5, 6) if len(word) > n), *(f"{word[-n:]}$" for n in (4, 5) if len(word) > n)}


def sentences(text: str) -> list[str]:
    return [s for s in _SENTENCE.split(text) if s]


def _words(sentence: str) -> list[str]:
    return _WORD.findall(sentence.lower())


class Model(dict):
    """Word to its parts that have a weight, filled in as words turn up."""

    KEPT_WORDS, KEPT_LETTERS = 500_000, 60

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __reduce__(self):
        return Model, (self.weights, self.bias)

    def __missing__(self, word: str) -> tuple[str, ...]:
        parts = tuple(part for part in word_parts(word) if part in self.weights)
        if len(word) <= self.KEPT_LETTERS:
            if len(self) >= self.KEPT_WORDS:
                self.clear()
            self[word] = parts
        return parts

    def _sum(self, sentence: str) -> float:
        parts = [part for found in map(self.__getitem__, _WORD.findall(sentence)) if found for part in found]
        return sum(map(self.weights.__getitem__, set(parts))) if parts else 0.0

    def sentence_scores(self, text: str) -> np.ndarray:
        """One score per sentence; one for an empty text."""
        sums = [self._sum(s) for s in sentences(text.lower())] or [0.0]
        return 1 / (1 + np.exp(-np.clip(np.array(sums) + self.bias, -30, 30)))

    def score(self, text: str) -> float:
        return float(-np.expm1(np.log1p(-self.sentence_scores(text)).sum()))


def fit(bags: list[tuple[int, list[list[str]], int]], steps: int = 300, rate: float = 0.3, decay: float = 1e-2) -> Model:
    """Learn from (label, word parts of each sentence, number of sentences without any) by gradient descent (Adam)."""
    names = sorted({part for _, bag, _ in bags for sentence in bag for part in sentence})
    number = {name: i for i, name in enumerate(names)}
    sentence_of, part, document_of, times, count = [], [], [], [], 0
    for document, (_, bag, without) in enumerate(bags):
        for sentence in [*bag, []]:  # those without parts are alike: one stands for all
            part += [number[x] for x in sentence]
            sentence_of += repeat(count, len(sentence))
            document_of.append(document)
            times.append(1 if sentence else without)
            count += 1
    sentence_of, part, document_of, times = (np.array(x, dtype=np.int64) for x in (sentence_of, part, document_of, times))
    toxic = np.array([label for label, _, _ in bags], dtype=bool)
    weights, bias = np.zeros(len(names) + 1), -5.0
    weights[-1] = bias
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    share = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    for step in range(1, steps + 1):
        z = np.bincount(sentence_of, weights[part], minlength=count) + weights[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        clean = np.exp(np.bincount(document_of, times * np.log1p(-np.minimum(p, 1 - 1e-12)), minlength=len(bags)))
        # Of the log-likelihood: -p for a clean document, p * clean / (1 - clean) for a toxic one.
        pull = np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0) * share
        slope = times * p * pull[document_of]
        gradient = np.r_[np.bincount(part, slope[sentence_of], minlength=len(names)), slope.sum()] + decay * np.r_[weights[:-1], 0] / max(1, len(names)) ** 0.5
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    return Model({name: float(w) for name, w in zip(names, weights) if abs(w) > 1e-3}, float(weights[-1]))


def _parts_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label, text in zip(batch["toxic"], batch["text"]):
            parts = {part for word in set(_words(text.as_py())) for part in word_parts(word)}
            yield pa.record_batch([pa.array(list(parts), pa.string()), pa.array([label.as_py()] * len(parts), pa.int32())], names=["part", "toxic"])


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, most_parts: int = PARTS) -> Model:
    """A model from documents and their ``labels`` (doc_id, toxic).

    Learns from at most ``per_label`` documents of each label, picked by hash, and from the ``most_parts`` word
    parts whose occurrence differs most between the labels; both bound the size of the training, not what is scored.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("key"), F.col("toxic").cast("int").alias("toxic")).where("key is not null")
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("key"), "key").limit(per_label) for label in (0, 1)]
    sample = stored(keyed_texts(docs).join(F.broadcast(picked[0].union(picked[1])), "key").select("toxic", "text"))
    total = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    seen = sample.mapInArrow(_parts_once, "part string, toxic int").groupBy("part").agg(
        F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_clean"))
    odds = F.log((F.col("in_toxic") + 0.5) / (total.get(1, 0) + 1)) - F.log((F.col("in_clean") + 0.5) / (total.get(0, 0) + 1))
    telling = seen.where(F.col("in_toxic") + F.col("in_clean") >= LEAST_DOCUMENTS).orderBy(F.abs(odds).desc(), "part").limit(most_parts)
    parts = {row["part"] for row in telling.select("part").collect()}

    def bag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = [[sorted({p for w in _words(s) for p in word_parts(w)} & parts) for s in sentences(text)] for text in batch["text"].to_pylist()]
            without = [max(1, len(x)) - sum(map(bool, x)) for x in bags]
            bags = [[s for s in x if s] for x in bags]
            yield pa.record_batch([batch["toxic"], pa.array(bags, pa.list_(pa.list_(pa.string()))), pa.array(without, pa.int32())],
                                  names=["toxic", "bag", "without"])

    rows = sample.mapInArrow(bag, "toxic int, bag array<array<string>>, without int").collect()
    return fit([tuple(row) for row in rows])


def _scorer(model: Model, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, guilty = [], []
            for text in batch["text"]:
                text = text.as_py()
                by_sentence = model.sentence_scores(text)
                scores.append(float(-np.expm1(np.log1p(-by_sentence).sum())))
                found = np.flatnonzero(by_sentence >= threshold).tolist() if text else []
                guilty.append([sentences(text)[i] for i in found] if found else [])
            yield pa.record_batch([batch["key"], pa.array(scores, pa.float64()), pa.array(guilty, pa.list_(pa.string()))], names=["key", "score", "sentences"])

    return score


def toxicity_scores(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and the offending ``sentences`` of every document."""
    scored = keyed_texts(docs).mapInArrow(_scorer(model, threshold), "key long, score double, sentences array<string>")
    return scored.withColumn("doc_id", real_id(F.col("key")))


def without_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([model.score(text or "") < threshold for text in batch["text"].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one in ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones that are not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
