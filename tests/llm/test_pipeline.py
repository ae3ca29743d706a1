"""The corpus pipeline over the smallest sample tables."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from soundcheck.llm.shared import stored


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_each_stage_hands_on_documents(spark, small_dir):
    docs = first = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, small_dir))
        assert kept.columns == first.columns, name
        assert kept.exceptAll(docs).isEmpty() and 0.7 * docs.count() <= kept.count() <= docs.count(), name
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == docs.count()
