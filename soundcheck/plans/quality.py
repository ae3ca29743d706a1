"""Data quality: column profiles, orphaned foreign keys and play ids sent more than once."""

from __future__ import annotations

import functools
from collections import defaultdict
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundcheck.plans.base import report, rows
from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import PLAYS, SCHEMAS

# (fact table, key column, dimension table, dimension key) for every checked foreign key.
FOREIGN_KEYS = (
    ("listening_sessions", "user_id", "users", "user_id"),
    ("listening_sessions", "track_id", "tracks", "track_id"),
    ("listening_sessions", "artist_id", "artists", "artist_id"),
    ("listening_sessions", "genre_id", "genres", "genre_id"),
    ("listening_sessions", "device_id", "devices", "device_id"),
    ("listening_sessions", "country_code", "countries", "country_code"),
    ("subscription_events", "user_id", "users", "user_id"),
)


def _keys_in_use(t: Catalog, fact: str) -> DataFrame:
    """Every key column of every ``fact`` row as ``(table_name, key_column, key)``, read in one pass."""
    cols = [col for table, col, _, _ in FOREIGN_KEYS if table == fact]
    keys = t.table(fact).select(*[F.col(c).cast("string").alias(c) for c in cols])
    return keys.unpivot([], cols, "key_column", "key").select(F.lit(fact).alias("table_name"), "key_column", "key")


def _known_keys(t: Catalog, fact: str, col: str, dim: str, dim_key: str) -> DataFrame:
    """The keys of one dimension, and a null so that an empty dimension or fact table has a row too."""
    keys = t.table(dim).select(F.col(dim_key).cast("string").alias("key"))
    keys = keys.unionByName(t.spark.range(1).select(F.lit(None).cast("string").alias("key")))
    return keys.select(F.lit(fact).alias("table_name"), F.lit(col).alias("key_column"), "key")


@report
def orphan_key_report(t: Catalog) -> DataFrame:
    """Per checked fact key column: rows with a null key, rows whose key matches no
    dimension row (exact match), and how many distinct such keys there are.

    Keys in use and keys of the dimensions are counted together per distinct key, so facts
    are combined before the only shuffle that grows with them.
    """
    used = [_keys_in_use(t, fact).withColumn("_uses", F.lit(1)) for fact in dict.fromkeys(k[0] for k in FOREIGN_KEYS)]
    known = [_known_keys(t, *spec).withColumn("_uses", F.lit(0)) for spec in FOREIGN_KEYS]
    per_key = (
        functools.reduce(DataFrame.unionByName, used + known)
        .groupBy("table_name", "key_column", "key")
        .agg(F.sum("_uses").alias("_n"), F.min("_uses").alias("_fewest"))
    )
    orphan = F.col("key").isNotNull() & (F.col("_fewest") == 1)
    return (
        per_key.groupBy("table_name", "key_column")
        .agg(
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan).alias("distinct_orphans"),
        )
        .orderBy("table_name", "key_column")
    )


ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{fact}' AS table_name, '{col}' AS key_column,
       count(*) FILTER (WHERE f.{col} IS NULL)::BIGINT AS null_rows,
       count(*) FILTER (WHERE f.{col} IS NOT NULL AND f.{col} NOT IN (SELECT {key} FROM {dim}))::BIGINT AS orphan_rows,
       count(DISTINCT CASE WHEN f.{col} NOT IN (SELECT {key} FROM {dim}) THEN f.{col} END)::BIGINT AS distinct_orphans
FROM {fact} f"""
    for fact, col, dim, key in FOREIGN_KEYS
)


@report
def duplicate_session_report(t: Catalog) -> DataFrame:
    """Play ids occurring in more than one row: copies, and distinct versions over all 14
    columns (two nulls count as equal).  Repeated ids are found from the id column alone;
    only their rows are compared in full."""
    repeated = t.sessions.groupBy("session_id").agg(rows().alias("_copies")).where(F.col("_copies") > 1)
    versions = (
        t.sessions.join(repeated.select("session_id"), "session_id", "left_semi")
        .groupBy(*[f.name for f in PLAYS.fields])
        .agg(rows().alias("_n"))
    )
    return versions.groupBy("session_id").agg(F.sum("_n").cast("long").alias("copies"), rows().alias("versions"))


DUPLICATE_SESSION_REPORT_SQL = """
WITH v AS (SELECT session_id, count(*) AS n FROM listening_sessions GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT session_id, sum(n)::BIGINT AS copies, count(*)::BIGINT AS versions FROM v GROUP BY 1 HAVING sum(n) > 1 ORDER BY 1
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f.name for f in PLAYS.fields))


#: A number for every column of every raw table: shorter than two names beside each value.
COLUMN_NUMBERS = {column: i for i, column in enumerate((table, name) for table, schema in SCHEMAS.items() for name in schema.names)}


def _column_figures(name: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with the figures that need no grouping, all taken in one pass."""
    figures = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        is_text = isinstance(field.dataType, T.StringType)
        untidy = F.count_if((c == "") | c.startswith(" ") | c.endswith(" ")) if is_text else F.lit(0).cast("long")
        figures.append(F.struct(
            F.lit(COLUMN_NUMBERS[name, field.name]).alias("column"),
            F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"), rows().alias("rows"),
            F.count_if(c.isNull()).alias("nulls"), untidy.alias("untidy"),
            F.min(c).cast("string").alias("min_value"), F.max(c).cast("string").alias("max_value"),
        ))
    return df.agg(F.array(*figures).alias("figures")).select(F.inline("figures"))


def _values(name: str, df: DataFrame) -> dict[str, DataFrame]:
    """Every value beside the number of its column: texts, times, and all others as text that tells any two apart."""
    kinds = defaultdict(list)
    for field in df.schema.fields:
        c, kind = F.col(f"`{field.name}`"), "others"
        if isinstance(field.dataType, T.StringType):
            kind = "texts"
        elif isinstance(field.dataType, T.TimestampNTZType):
            kind = "times"
        elif isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # 0.0 and -0.0 are one value
        kinds[kind].append((F.lit(COLUMN_NUMBERS[name, field.name]), c.cast("string") if kind == "others" else c))
    return {kind: df.select(F.stack(F.lit(len(found)), *chain(*found)).alias("column", "value")) for kind, found in kinds.items()}


def _frequencies(values: list[DataFrame]) -> DataFrame:
    """Per column number: different values, and rows with the most frequent one."""
    return (
        functools.reduce(DataFrame.unionByName, values).where(F.col("value").isNotNull())
        .groupBy("column", "value").agg(rows().alias("n"))
        .groupBy("column").agg(rows().alias("distinct_values"), F.max("n").alias("top_value_rows"))
    )


@report
def column_profile(t: Catalog) -> DataFrame:
    """Per column of every raw table: rows, nulls, distinct values, rows with the most frequent value,
    untidy texts (empty, or with a space at an end), and the smallest and largest value as text.

    Figures are exact.  Values are counted where they are read, so a frequent value is sent once per
    task.  Texts, times and other values are counted apart, each from their own columns alone, so that no
    task holds the different values of all columns at once.
    """
    tables = {name: t.table(name) for name in SCHEMAS}
    figures = functools.reduce(DataFrame.unionByName, (_column_figures(*table) for table in tables.items()))
    values = [_values(*table) for table in tables.items()]
    by_kind = ([found[kind] for found in values if kind in found] for kind in ("texts", "times", "others"))
    frequent = functools.reduce(DataFrame.unionByName, map(_frequencies, by_kind))
    return (
        figures.join(frequent, "column", "left")
        .select("table_name", "column_name", "rows", "nulls",
                F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                F.coalesce("top_value_rows", F.lit(0)).alias("top_value_rows"), "untidy", "min_value", "max_value")
        .orderBy("table_name", "column_name")
    )


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls,
       count(DISTINCT {f.name}) AS distinct_values,
       coalesce((SELECT max(n) FROM (SELECT count({f.name}) AS n FROM {table} GROUP BY {f.name})), 0) AS top_value_rows,
       {f"count(*) FILTER (WHERE {f.name} = '' OR {f.name} LIKE ' %' OR {f.name} LIKE '% ')" if isinstance(f.dataType, T.StringType) else 0} AS untidy,
       min({f.name})::VARCHAR AS min_value, max({f.name})::VARCHAR AS max_value FROM {table}"""
    for table, schema in SCHEMAS.items() for f in schema.fields
)
