"""The catalog: one lazy, typed DataFrame per raw table.

A table is found under ``<root>/<name>.<ext>`` (a file or a folder of part files) or,
failing that, under the dashboard export name (``fact_listening_session.csv`` and so on).
Columns are selected and cast **by name** against the declared schema, so reordered or
extra source columns do no harm.  CSV is read as text and cast afterwards: only empty
fields become null, and a token such as ``NA`` stays text.
"""

from __future__ import annotations

import copy
from collections.abc import Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundcheck.sources.schemas import EXPORT_FILE_STEMS, SCHEMAS, TABLES

FORMATS = ("parquet", "csv")


class MissingTableError(FileNotFoundError):
    """A raw table has no file under the catalog root."""

    def __init__(self, table: str, root: str):
        super().__init__(f"table '{table}' not found under {root}")
        self.table = table
        self.root = root


def bind_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type.

    Extra source columns are dropped; a declared column missing from the source is an
    error, since silently filling it would change results.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = present.get(field.name.lower())
        if source is None:
            raise ValueError(
                f"declared column {field.name!r} is missing from the source; it has {df.columns}"
            )
        c = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(cols)


class Catalog:
    """Lazily loaded raw tables of one data set.

    ``Catalog.load(spark, root)`` resolves nothing until a table is first used; each table
    is read once per catalog.  CSV fields may hold quotes, doubled inside quoted fields; for
    line breaks inside fields name the tables in ``multi_line``, whose files are then not split.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", multi_line: Collection[str] = ()):
        if fmt not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.multi_line = multi_line
        self._frames: dict[str, DataFrame] = {}
        self.play_totals: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet", multi_line: Collection[str] = ()) -> Catalog:
        return cls(spark, root, fmt, multi_line)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> Catalog:
        """A catalog over DataFrames already in hand (bound by name like files are)."""
        cat = cls(spark, "<memory>")
        for name, df in frames.items():
            cat._frames[name] = bind_by_name(df, SCHEMAS[name])
        return cat

    def with_play_totals(self, totals: DataFrame) -> Catalog:
        """The same tables, and totals of the plays for reports that can do without single plays."""
        other = copy.copy(self)
        other.play_totals = totals
        return other

    # -- reading -------------------------------------------------------------------
    def _read(self, name: str, path: str) -> DataFrame:
        if self.fmt == "parquet":
            return self.spark.read.parquet(path)
        return (
            self.spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", name in self.multi_line)
            .option("nullValue", "")
            .option("emptyValue", "")
            .csv(path)
        )

    def _locate_and_read(self, name: str) -> DataFrame:
        for stem in (name, EXPORT_FILE_STEMS.get(name, name)):
            path = f"{self.root}/{stem}.{self.fmt}"
            try:
                return self._read(name, path)
            except AnalysisException as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                    raise
        raise MissingTableError(name, self.root)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown table {name!r}; known: {', '.join(SCHEMAS)}")
        if name not in self._frames:
            self._frames[name] = bind_by_name(self._locate_and_read(name), SCHEMAS[name])
        return self._frames[name]

    def require(self, names: Iterable[str] = TABLES) -> Catalog:
        """Resolve the named tables now, raising :class:`MissingTableError` for the first absent one."""
        for name in names:
            self.table(name)
        return self

    def register_views(self, names: Iterable[str] = TABLES) -> None:
        """Register each table as a temporary view under its own name, for SQL users."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    # -- short names ---------------------------------------------------------------
    @property
    def sessions(self) -> DataFrame:
        return self.table("listening_sessions")

    @property
    def library_plays(self) -> DataFrame:
        return self.table("library_plays")

    @property
    def events(self) -> DataFrame:
        return self.table("subscription_events")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @property
    def genres(self) -> DataFrame:
        return self.table("genres")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @property
    def plans(self) -> DataFrame:
        return self.table("plans")
