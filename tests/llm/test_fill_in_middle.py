"""Cuts, forms and the way back, against plain Python over invented documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from soundcheck.llm.fill_in_middle import fill_in_middle, restored
from tests.llm.odd import documents, empty

# Texts made up for this test: some hold marks, or come close to holding one.
NEAR_MARKS = ["a <P> b", "ends in <M>", "<S>", "<<P", "<P<S<M", "P><S ><M", "日本語" * 40, "é<", ">x<", "𝒳𝒴𝒵 😀 é" * 9]


def arranged(doc_id, text, seed=1):
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, third, fourth = (int(digest[i: i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((one % (n + 1), two % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or third % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    prefix, middle, suffix = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
    first = suffix + prefix if fourth % 100 < 20 else prefix + suffix
    return doc_id, n, "spm" if fourth % 100 < 20 else "psm", a, b - a, first + middle


def test_documents_are_cut_and_restored(spark):
    docs, rows = documents(spark, n=120)
    more = [(5000 + i, text) for i, text in enumerate(NEAR_MARKS * 12)] + [(None, "no id"), (None, None), (7000, "twice the same"), (7000, "twice the same")]
    table = docs.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    result = restored(fill_in_middle(table)).collect()
    want = [(*arranged(i, text), text or "") for i, text in [*rows, *more]]
    assert {r.form for r in result} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, result), key=repr) == sorted(want, key=repr)


def test_other_marks_and_shares(spark):
    docs, rows = documents(spark)
    marks = ("<|prefix|>", "<|suffix|>", "<|middle|>")
    table = fill_in_middle(docs, marks, seed=7, plain_percent=0, suffix_first_percent=100)
    assert {r.form for r in table.where("n_chars > 0").select("form").distinct().collect()} == {"spm"}
    assert {(r.doc_id, r.text) for r in restored(table, marks).collect()} == {(i, text or "") for i, text in rows}
    assert table.where("form = 'spm'").where(~F.col("output").startswith("<|suffix|>")).isEmpty()


def test_an_empty_table_gives_an_empty_result(spark):
    assert restored(fill_in_middle(empty(spark))).count() == 0
