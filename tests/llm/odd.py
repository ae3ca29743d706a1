"""Small document tables that the tests invent: odd rows, copies and near copies."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, kept string, _0 int, _dropped long"
ODD_TEXTS = [None, "", " ", "\n\t ", "one", "One two", "one  two\nthree four", "é ü 漢字 \x00 x", "word " * 3000, "a\x0bb\x0cc", "x" * 50_000]


def documents(spark: SparkSession, seed: int = 0, n: int = 60) -> tuple[DataFrame, list[tuple[int | None, str | None]]]:
    """A table whose extra columns have awkward names, and its (doc_id, text) pairs."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    texts = list(ODD_TEXTS)
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.4 or len(texts) < 20:
            texts.append(" ".join(rng.choices(words, k=rng.randint(1, 120))))
        else:  # a copy, a copy with a changed word, or a shared passage within new text
            old = (rng.choice(texts[len(ODD_TEXTS):]) or "").split()
            if kind < 0.6:
                texts.append("\n".join(old))
            elif kind < 0.8 and old:
                old[rng.randrange(len(old))] = "changed"
                texts.append(" ".join(old))
            else:
                texts.append(" ".join(rng.choices(words, k=10) + old[:40] + rng.choices(words, k=5)))
    rows = list(zip(rng.sample(range(10 * n), len(texts)), texts))
    spark_rows = [(i, t, None, "s", None, "key", None, 1, i) for i, t in rows]
    return spark.createDataFrame(spark_rows, SCHEMA).repartition(3), rows


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)
