"""The tree of shared beginnings against plain Python over invented conversations."""

from __future__ import annotations

import random

from soundcheck.llm import prefix_trie
from tests.llm.trie import trie

TURNS = "conv_id long, turn long, role string, text string, path string, depth string"


def test_nodes_of_conversations_that_share_beginnings(spark, monkeypatch):
    # Turns made up for this test; many conversations are equal, and one is much longer than the others.
    rng, rows, conversations = random.Random(6), [], {}
    for conv in rng.sample(range(-50, 900), 260):
        said = [(rng.choice(["user", "user", "assistant"]), rng.choice(["hi", "how are you", "", "a\tb  c"])) for _ in range(rng.choice([0, 1, 2, 2, 3, 5]))]
        if rng.random() < 0.3:
            said = [("user", "the same for many"), ("assistant", "yes it is")][: rng.randint(1, 2)]
        conversations[conv] = said
    conversations[950] = [("user", "hi")] * 19
    conversations[951] = conversations[952] = [*conversations[950][:12], *[("assistant", f"turn {i}") for i in range(90)]]
    conversations[953] = [*conversations[951][:60], ("user", "another end")]
    for conv, said in conversations.items():
        rows += [(conv, turn if turn else None, role or None, text or None, "x", "y") for turn, (role, text) in enumerate(said)]
    monkeypatch.setattr(prefix_trie, "PIECE_IDS", 7)
    turns = spark.createDataFrame(rows, TURNS).repartition(5)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    result = [tuple(r) for r in prefix_trie.prefix_trie(turns, every).collect()]
    assert len(result) == len(set(result)) and set(result) == trie(conversations)
    spoken = {c: said for c, said in conversations.items() if said}
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == trie(spoken)


def test_role_and_text_are_told_apart(spark):
    rows = [(1, 0, "a", "b:c"), (2, 0, "a:b", "c"), (3, 0, None, None), (4, 0, "", ""), (None, 0, "a", "b:c")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert {tuple(r) for r in prefix_trie.prefix_trie(turns).collect()} == trie({1: [("a", "b:c")], 2: [("a:b", "c")], 3: [("", "")], 4: [("", "")]})


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
