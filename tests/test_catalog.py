"""Loading: CSV bound by name, text kept as text, export file names, and missing tables."""

import os
import tempfile

import pytest

from soundcheck import Catalog, MissingTableError
from soundcheck.jobs.tables import load_star_schema
from tests.conftest import data_dir


def test_csv_binds_by_name_and_keeps_text(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    # made-up rows: columns reordered, one extra column, and the token NA as a region name
    with open(os.path.join(root, "countries.csv"), "w") as f:
        f.write("continent,extra,country_name,country_code,region\n")
        f.write("North America,x,United States,US,NA\n")
        f.write("Europe,y,Spain,ES,\n")
    rows = Catalog.load(spark, root, fmt="csv").countries.orderBy("country_code").collect()
    assert [tuple(r) for r in rows] == [("ES", "Spain", None, "Europe"), ("US", "United States", "NA", "North America")]


def test_export_file_names_are_accepted(spark):
    root = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(root, "dim_genre.csv"), "w") as f:
        f.write("genre_id,genre_name\n101,Jazz\n")
    row = Catalog.load(spark, root, fmt="csv").genres.first()
    assert (row.genre_id, row.genre_name) == (101, "Jazz")


def test_csv_round_trip_matches_parquet(spark):
    src = data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="csv-")
    parquet = Catalog.load(spark, src)
    for name in ("listening_sessions", "users"):
        (parquet.table(name).write.option("header", True)
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(os.path.join(root, f"{name}.csv")))
    csv = Catalog.load(spark, root, fmt="csv")
    for name in ("listening_sessions", "users"):
        assert csv.table(name).schema == parquet.table(name).schema
        assert csv.table(name).exceptAll(parquet.table(name)).count() == 0
        assert parquet.table(name).exceptAll(csv.table(name)).count() == 0


def test_missing_table_stops_before_writing(spark):
    root = tempfile.mkdtemp(prefix="partial-")
    out = tempfile.mkdtemp(prefix="out-")
    with open(os.path.join(root, "genres.csv"), "w") as f:
        f.write("genre_id,genre_name\n1,Jazz\n")
    with pytest.raises(MissingTableError, match="listening_sessions"):
        load_star_schema(spark, root, out=out, fmt="csv")
    assert os.listdir(out) == []
