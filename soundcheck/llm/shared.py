"""What the text operators share: document keys, tables that cut lineage, bounded slices.

Documents are told apart by ``doc_id``.  A row without one gets a key made from its text,
above every real id, so it takes part like any other row, stands behind documents that have an id,
and comes out with a null id.
Repeated rows (same id, same text) count as one document wherever documents are compared.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys from this value on belong to rows without an id; real ids lie below it.
NO_ID = 2**61


def text_key(doc_id: Column, text: Column) -> Column:
    """``doc_id``, or for a null id a key from the text, from ``NO_ID`` on."""
    made = F.lit(NO_ID) + F.pmod(F.xxhash64(text), F.lit(2**61 - 1))
    return F.coalesce(doc_id.cast("long"), made)


def real_id(key: Column) -> Column:
    """The id behind a ``text_key``: null for rows that had none."""
    return F.when(key < F.lit(NO_ID), key)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """``key`` and ``text`` (null as empty) of every row; other columns are left behind."""
    return docs.select(
        text_key(docs["doc_id"], docs["text"]).alias("key"),
        F.coalesce(docs["text"], F.lit("")).alias("text"),
    )


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="soundcheck-")


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``; where that is unset, a new temporary folder in local mode only."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
    return (found or _local_folder()).rstrip("/")


def new_folder(spark: SparkSession) -> str:
    """The path of an intermediate table that does not exist yet; those of one Spark application share a folder."""
    return f"{shared_folder(spark)}/soundcheck-llm/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to a new table in the shared folder and read back.

    Later steps start from the files, which survive the loss of any executor.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that each slice holds about ``max_bytes`` of ``column``.

    A single longer text makes a slice of its own, whole.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(first, last - first)
            first = last
