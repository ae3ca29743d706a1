"""Fingerprints and their groups against brute force over invented documents."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from soundcheck.llm import simhash
from soundcheck.llm.components import components
from tests.llm.odd import documents, empty

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i: i + n]), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Smallest name that links of at most two bits lead to, for each (name, fingerprint)."""
    root = {name: name for name, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


@pytest.mark.parametrize("n", [3, 5])
def test_documents_with_close_fingerprints_form_groups(spark, n):
    docs, rows = documents(spark, seed=3)
    prints = [(i, fingerprint(text, n)) for i, text in rows]
    root = groups(prints)
    table = docs.select("doc_id", "text").union(docs.select("doc_id", "text").limit(20))  # some rows twice
    result = {tuple(r) for r in simhash.simhash_components(table, n).collect()}
    assert result == {(i, f"{value:016x}", root[i]) for i, value in prints}


def test_rows_without_id_stand_behind_documents(spark):
    rows = spark.createDataFrame([(7, "some words that are here twice"), (None, "some words that are here twice"), (None, "alone in the whole table"), (9, None), (4, " ")],
                                 "doc_id long, text string")
    assert sorted(((r.doc_id, r.component_id) for r in simhash.simhash_components(rows).collect()), key=str) == [(4, 4), (7, 7), (9, 4), (None, 7), (None, None)]


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_links_connect_what_differs_in_two_bits(spark, crowd):
    rng = random.Random(8)
    centres = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    prints = {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for centre in centres for _ in range(40)}
    named = list(enumerate(sorted(prints)))
    rows = [(i, value - (1 << 64) if value >> 63 else value) for i, value in named]
    tied = {r.id: r.root for r in components(simhash.links(spark.createDataFrame(rows, "leader long, print long"), crowd)).collect()}
    assert {i: tied.get(i, i) for i, _ in named} == groups(named)


def test_an_empty_table_gives_an_empty_result(spark):
    assert simhash.simhash_components(empty(spark)).count() == 0
