"""Every table that a page refresh writes equals the report it is named for."""

from __future__ import annotations

import os

import pytest

from soundcheck.jobs import pages
from soundcheck.plans import churn, content, fraud, geography, listening, overview, revenue, segments
from soundcheck.sources.catalog import Catalog
from tests.oracle import assert_same

PAGES = ["executive_summary", "revenue_mrr", "listening_behaviour", "user_segments", "geographic_analysis",
         "content_catalogue", "fraud_risk", "churn_prediction"]
MODULES = (overview, revenue, listening, segments, geography, content, fraud, churn)


@pytest.mark.parametrize("page", PAGES)
def test_page_tables_equal_their_reports(spark, small_dir, tmp_path, page):
    getattr(pages, f"{page}_refresh")(spark, small_dir, str(tmp_path))
    (folder,) = tmp_path.iterdir()
    tables = set(os.listdir(folder)) - {"play_totals"}
    assert len(tables) >= 3
    for name in tables:
        report = next(getattr(m, name) for m in MODULES if hasattr(m, name))
        assert_same(spark.read.parquet(f"{folder}/{name}").collect(), report(spark, small_dir).collect())


@pytest.mark.parametrize("page,passes", [("listening_behaviour", 2), ("geographic_analysis", 1), ("fraud_risk", 2), ("user_segments", 1),
                                         ("revenue_mrr", 1), ("content_catalogue", 1)])
def test_pages_read_the_plays_at_most_twice(spark, small_dir, tmp_path, monkeypatch, page, passes):
    written = []
    write = pages.write_table
    monkeypatch.setattr(pages, "write_table", lambda df, *where: written.append(df) or write(df, *where))
    getattr(pages, f"{page}_refresh")(spark, small_dir, str(tmp_path))
    plays = Catalog.load(spark, small_dir).sessions.inputFiles()
    assert sum(plays[0] in df.inputFiles() for df in written) <= passes
