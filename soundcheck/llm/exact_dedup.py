"""Exact duplicates by content sort.

Texts are compared without white space.  Sampled splitters deal the texts out by range, each
range is sorted (on disk where it must be), equal texts become neighbours, and neighbours are
compared in full.  Of equal texts the longest original stays, then the smallest ``doc_id``.

A text with very many copies would fill one range.  There can be only ``HEAVY_TEXTS`` texts
that each hold more than that fraction of all rows; these few are counted first, their copies
are spread over several ranges, and their survivor comes from the count.

Null text counts as empty, and all empty texts are equal.  Of repeated rows one stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundcheck.llm.shared import real_id, text_key

#: At most so many texts are treated as heavy, so their table is small enough to broadcast.
HEAVY_TEXTS = 10_000
#: No text with fewer copies than this is heavy.
RUN_ROWS = 500

_WHITE = " \t\n\x0b\x0c\r"


def _placed(docs: DataFrame, carried: list[str], run_rows: int) -> DataFrame:
    """Every row with its group's survivor; ``carried`` columns come along as _0, _1, ..."""
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        text_key(docs["doc_id"], docs["text"]).alias("key"),
        text.alias("text"),
        F.char_length(text).alias("size"),
        F.sha2(F.translate(text, _WHITE, ""), 256).alias("digest"),
        F.substring(F.translate(text, _WHITE, ""), 1, 32).alias("head"),
        *[docs[c].alias(f"_{i}") for i, c in enumerate(carried)],
    )
    limit = max(run_rows, docs.count() // HEAVY_TEXTS)
    heavy = (
        rows.groupBy("digest")
        .agg(F.count(F.lit(1)).alias("copies"), F.max(F.struct("size", (-F.col("key")).alias("less"))).alias("best"))
        .where(F.col("copies") > limit)
        .select("digest", "copies", (-F.col("best.less")).alias("best_key"))
    )
    spread = F.when(F.col("copies").isNull(), 0).otherwise(
        F.pmod(F.xxhash64("key"), F.ceil(F.col("copies") / limit)))
    ranges = (
        rows.join(F.broadcast(heavy), "digest", "left")
        .withColumn("part", spread)
        .repartitionByRange("head", "digest", "part")
        .withColumn("body", F.translate("text", _WHITE, ""))
        .drop("text")
    )
    equal = Window.partitionBy("head", "digest", "part", "body")
    best_first = equal.orderBy(F.col("size").desc(), "key")
    return (
        ranges.withColumn("nth", F.row_number().over(best_first))
        .withColumn("first_key", F.first("key").over(best_first))
        .withColumn("in_run", F.count(F.lit(1)).over(equal))
        .withColumn("keep_key", F.coalesce("best_key", "first_key"))
        .withColumn("group_size", F.coalesce("copies", "in_run"))
        .withColumn("kept", (F.col("nth") == 1) & (F.col("key") == F.col("keep_key")))
    )


def exact_duplicates(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """One row per document: the ``keep_id`` that stands for its text, how many rows share
    the text, whether this row is the one kept, and the SHA-256 of the text without white space."""
    return _placed(docs, [], run_rows).select(
        real_id(F.col("key")).alias("doc_id"),
        real_id(F.col("keep_key")).alias("keep_id"),
        "group_size", "kept", F.col("digest").alias("text_sha256"),
    )


def distinct_documents(docs: DataFrame, run_rows: int = RUN_ROWS) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    placed = _placed(docs, docs.columns, run_rows).where("kept")
    return placed.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
