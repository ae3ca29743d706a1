"""De-duplicating ingests: arriving play and event files appended to tables holding one row
per id.

Each micro-batch drops the ids that the table already has and writes the rest to its own
``batch_id=N`` folder of the table.  The table itself is the memory, so no state grows with
the ids seen.  A batch replayed after a stop looks only at the folders before its own and
overwrites that, so re-reading input or restarting at any point yields the same ids once.
Each batch reads the id column of the whole table: prefer few large batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from soundcheck.sources.schemas import EVENTS, PLAYS
from soundcheck.streaming.common import file_stream, make_table, run_to_completion, stream_paths


def dedup_ingest(spark: SparkSession, source: str, schema: StructType, key: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Append rows of files under ``source`` whose ``key`` has not been written before to the
    Parquet table at ``table``; process what is present now and return the table."""
    in_batches = StructType([*schema.fields]).add("batch_id", LongType())
    make_table(spark, table, in_batches, "batch_id")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        written = batch.sparkSession.read.schema(in_batches).parquet(table).where(F.col("batch_id") < batch_id)
        known = written.select(F.col(key).alias("_known"))
        new = batch.dropDuplicates([key]).join(known, F.col(key).eqNullSafe(F.col("_known")), "left_anti")
        new.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    query = (
        file_stream(spark, source, schema, files_per_batch)
        .writeStream.foreachBatch(append_new)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return spark.read.schema(in_batches).parquet(table).drop("batch_id")


def sessions_incremental_ingest(spark: SparkSession, root: str, out: str | None = None,
                                source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest arriving play files into a play table with one row per ``session_id``."""
    paths = stream_paths(spark, root, "sessions_ingest", out)
    src = source or f"{root}/listening_sessions.parquet"
    return dedup_ingest(spark, src, PLAYS, "session_id", paths.result, paths.checkpoint, files_per_batch)


def subscription_events_ingest(spark: SparkSession, root: str, out: str | None = None,
                               source: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Ingest arriving subscription-event files into an event table with one row per ``event_id``."""
    paths = stream_paths(spark, root, "events_ingest", out)
    src = source or f"{root}/subscription_events.parquet"
    return dedup_ingest(spark, src, EVENTS, "event_id", paths.result, paths.checkpoint, files_per_batch)


# Batch statement of the de-duplicated event table (replayed copies are identical).
SUBSCRIPTION_EVENTS_INGEST_SQL = "SELECT DISTINCT ON (event_id) * FROM subscription_events"
