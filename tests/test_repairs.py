"""Cases on the edges of what the jobs promise: quoted CSV, late rows, clean input, label ties."""

from __future__ import annotations

import os
from decimal import ROUND_HALF_EVEN, Decimal

from pyspark.sql import functions as F

from soundcheck.functions import format_measure
from soundcheck.jobs import tables
from soundcheck.operators import dense_crosstab
from soundcheck.plans import fraud
from soundcheck.sources.catalog import Catalog


def test_csv_fields_may_hold_quotes_commas_and_line_breaks(spark, tmp_path):
    (tmp_path / "genres.csv").write_text('genre_id,genre_name\n1,"Rock ""n"" Roll, live"\n2,"two\nlines"\n')
    names = Catalog.load(spark, str(tmp_path), "csv", multi_line=["genres"]).table("genres").orderBy("genre_id").collect()
    assert [r.genre_name for r in names] == ['Rock "n" Roll, live', "two\nlines"]


def test_quarantine_of_input_without_bad_rows_is_empty(spark, small_dir, tmp_path):
    good = tables.play_rejection_reason(Catalog.load(spark, small_dir)).where("reason IS NULL").drop("reason")
    for name in os.listdir(small_dir):
        if name != "listening_sessions.parquet":
            os.symlink(f"{small_dir}/{name}", tmp_path / name)
    good.write.parquet(f"{tmp_path}/listening_sessions.parquet")
    assert tables.session_quarantine(spark, str(tmp_path), str(tmp_path / "out")).count() == 0
    assert spark.table("plays_clean").count() == good.count()


def test_labels_round_ties_to_even_on_the_exact_value(spark):
    values = [i / 10_000 + 0.0005 for i in range(0, 1000, 10)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    want = [f"{Decimal(v * 100.0).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}%" for v in values]
    assert [r[0] for r in df.select(format_measure("v", "percent", 1)).collect()] == want
    signs = spark.createDataFrame([(0.12,), (-0.05,), (0.0,), (0.001,)], "v double")
    assert [r[0] for r in signs.select(format_measure("v", "signed_percent")).collect()] == ["+12%", "-5%", "+0%", "+0%"]


def test_dense_crosstab_reads_its_input_once(spark, small_dir):
    plays = spark.read.parquet(f"{small_dir}/listening_sessions.parquet")
    table = dense_crosstab(plays, "country_code", "genre_id")
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert table.count() == plays.select("country_code").na.drop().distinct().count() * plays.select("genre_id").na.drop().distinct().count()


def test_fraud_page_histogram_holds_every_play(spark, small_dir):
    plays = spark.read.parquet(f"{small_dir}/listening_sessions.parquet").where("listen_seconds IS NOT NULL").count()
    assert fraud.listen_duration_histogram(spark, small_dir).agg(F.sum("sessions")).first()[0] == plays
