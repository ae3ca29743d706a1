"""Exact, passage and near-copy de-duplication against brute force over invented documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from soundcheck.llm import exact_dedup, jaccard_join, substring_dedup
from soundcheck.llm.components import components
from soundcheck.llm.shared import keyed_texts
from tests.llm.odd import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("run_rows", [500, 1])
def test_exact_duplicates_keep_the_longest_then_smallest(spark, run_rows):
    docs, rows = documents(spark)
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {(i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(body.encode()).hexdigest()) for body, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, run_rows).collect()} == want
    kept = exact_dedup.distinct_documents(docs, run_rows)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {w[1] for w in want}


@pytest.mark.parametrize("run_rows", [500, 1])
def test_one_of_repeated_rows_and_rows_without_id_stays(spark, run_rows):
    rows = spark.createDataFrame([(1, "same text")] * 5 + [(None, "only here"), (None, None)], "doc_id long, text string")
    assert sorted(exact_dedup.distinct_documents(rows, run_rows).collect(), key=str) == [(1, "same text"), (None, "only here"), (None, None)]


def passages(rows, window):
    seen, found = set(), {}
    for i, text in sorted(rows):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            run = tuple(words[at: at + window])
            if run in seen:
                gone[at: at + window] = [True] * window
            seen.add(run)
        found[i] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    return found


@pytest.mark.parametrize("slice_bytes, bucket_bytes", [(8 << 20, 16 << 20), (600, 2000)])
def test_repeated_passages_are_removed_but_for_the_first(spark, slice_bytes, bucket_bytes):
    docs, rows = documents(spark, seed=1)
    result = substring_dedup.remove_repeated_passages(docs, 20, bucket_bytes, slice_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in result} == passages(rows, 20)
    repeated = substring_dedup.remove_repeated_passages(docs.union(docs), 20, bucket_bytes, slice_bytes).collect()
    assert {tuple(r) for r in repeated} == {tuple(r) for r in result}


def test_windows_of_a_phrase_in_every_document_share_no_bucket(spark):
    rng = random.Random(4)
    rows = []
    for i in range(80):  # the phrase stands within 20 words of every word
        words = rng.choices([f"w{x}" for x in range(300)], k=60)
        for at in (5, 20, 35, 50):
            words[at: at + 3] = ["as", "we", "know"]
        rows.append((i, " ".join(words) if i % 5 else rows[i - 3][1] if i else "short"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    texts = keyed_texts(docs)
    frequent = substring_dedup.frequent_minimisers(texts, 20, 40, 2000, sample=1.0)
    assert len(frequent)
    packed = texts.mapInArrow(substring_dedup._packer(20, 40, 2000, frequent), substring_dedup._PACKED)
    together = texts.mapInArrow(substring_dedup._packer(20, 40, 2000, frequent[:0]), substring_dedup._PACKED)
    largest = [df.where("packed is not null").groupBy("bucket").agg(F.sum(F.length("packed")).alias("n")).agg(F.max("n") / F.sum("n")).first()[0]
               for df in (packed, together)]
    assert largest[0] < 0.5 * largest[1]
    result = substring_dedup.remove_repeated_passages(docs, 20, 2000, 2000, sample=1.0).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in result} == passages(rows, 20)


def alike(rows, n, likeness):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at: at + n]) for at in range(max(1, len(words) - n + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:  # spread the smallest id until nothing changes
        before = dict(root)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and len(x & y) >= likeness * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return {i: (len(x), root[i]) for i, x in sets.items()}


@pytest.mark.parametrize("n, likeness, block_rows", [(4, Fraction(85, 100), 1500), (5, Fraction(4, 5), 2), (4, Fraction(85, 100), 1)])
def test_near_copies_form_the_components_of_all_links(spark, n, likeness, block_rows):
    docs, rows = documents(spark, seed=2)
    result = jaccard_join.ngram_components(docs, n, likeness, block_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == alike(rows, n, likeness)


def test_documents_apart_from_the_largest_group_keep_their_links(spark):
    # A long chain: neighbours are alike, its ends are not, so most documents are not alike the first one.
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(words[4 * i: 4 * i + 100])) for i in range(60)] + [(100 + i, " ".join(words[:100]) + f" end{i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_rows in (7, 1500):
        result = jaccard_join.ngram_components(docs, 4, Fraction(85, 100), block_rows).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in result} == alike(rows, 4, Fraction(85, 100))


def test_rows_without_id_never_displace_documents(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(7, text), (None, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    exact = {(r.doc_id, r.keep_id, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert exact == {(5, 5, True), (7, 5, False), (None, 5, False), (None, None, True)}
    near = {(r.doc_id, r.component_id) for r in jaccard_join.ngram_components(docs).collect()}
    assert near == {(5, 5), (7, 5), (None, 5), (None, None)}
    left = {(r.doc_id, r.n_removed) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert left == {(5, 0), (7, 40), (None, 40), (None, 0)}


def test_one_document_of_each_component_stays(spark):
    docs, rows = documents(spark, seed=2)
    want = {root for _, root in alike(rows, 5, Fraction(4, 5)).values()}
    kept = jaccard_join.one_per_component(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == want


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(3, 3)]
    found = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == {(i, 100) for i in range(101, 141)} | {(i, 7) for i in range(200, 230)}


def test_empty_tables_give_empty_results(spark):
    none = empty(spark)
    for result in (exact_dedup.exact_duplicates(none), exact_dedup.distinct_documents(none),
                   substring_dedup.remove_repeated_passages(none), jaccard_join.ngram_components(none), jaccard_join.one_per_component(none)):
        assert result.count() == 0
