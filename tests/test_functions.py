import datetime as dt

import pytest
from pyspark.sql import functions as F

from soundcheck.functions import bucketize, elapsed_days, format_measure, round_even
from soundcheck.plans.segments import AGE_EDGES, AGE_LABELS


def test_age_bins_are_right_closed(spark):
    ages = [0, 25, 26, 35, 55, 56, 100, 101, None]
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r[0] for r in df.select(bucketize("age", AGE_EDGES, AGE_LABELS)).collect()]
    assert got == [None, "<25", "25-34", "25-34", "45-54", "55+", "55+", None, None]


def test_round_even_on_binary_value(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    got = [r[0] for r in df.select(round_even("x", 2)).collect()]
    assert got == [0.12, 1.01, 0.55]


@pytest.mark.parametrize(
    "start,end,days",
    [
        (dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 1), 0),
        (dt.datetime(2024, 1, 1, 2), dt.datetime(2024, 1, 1, 0), -1),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), 1),
        (dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 16, 23), 15),
    ],
)
def test_elapsed_days_floors(spark, start, end, days):
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_days("a", "b")).first()[0] == days


def test_labels(spark):
    df = spark.createDataFrame([(1234.5, -56.4, 0.12345, 182.49, None)], "a double, b double, c double, d double, e double")
    row = df.select(
        format_measure("a", "currency"), format_measure("b", "currency"), format_measure("c", "percent", 1),
        format_measure("d", "seconds"), format_measure(F.col("e"), "thousands"),
    ).first()
    assert tuple(row) == ("$1,234", "$-56", "12.3%", "182s", None)
