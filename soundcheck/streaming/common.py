"""Shared plumbing for the streaming jobs: sources, folders and running to completion."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from soundcheck.jobs.output import output_root

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Rows up to 60 days behind the latest event time must count.  A row at the watermark itself
# is late, and the cast to a zoned timestamp may move it by an hour, hence a day more.
LATENESS = "61 days"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its checkpoint, its running totals and its result."""

    checkpoint: str
    totals: str
    result: str

    @classmethod
    def under(cls, base: str, name: str) -> StreamPaths:
        root = f"{base}/streams/{name}"
        return cls(f"{root}/progress", f"{root}/totals", f"{root}/table")


def stream_paths(spark: SparkSession, root: str, name: str, out: str | None = None) -> StreamPaths:
    return StreamPaths.under(output_root(spark, root, out), name)


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) rather
    than executor memory, unless the session already names a non-default provider."""
    current = spark.conf.get(STATE_STORE_SETTING, DEFAULT_STATE_STORE)
    if current == DEFAULT_STATE_STORE:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB_STATE_STORE)


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The file stream source treats a plain path as the partition base folder, which fails
    for a single file; a glob naming only that path reads a file or a folder alike.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving under ``path`` (a folder, a glob or one file) as a stream."""
    reader = spark.readStream.schema(schema)
    path = exact_glob(path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything present, re-raising its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def make_table(spark: SparkSession, path: str, schema: StructType, *parts: str) -> None:
    """Create an empty Parquet table at ``path``; one that is already there keeps its rows."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(path)
