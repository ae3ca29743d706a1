"""Streams over input split into several files, processed in several micro-batches and
restarted part-way, give the same final tables as one batch statement of the result."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from soundcheck.jobs.output import output_root
from soundcheck.streaming import aggregates, ingest
from soundcheck.streaming.aggregates import add_to_totals
from soundcheck.streaming.common import StreamPaths, make_table
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def _split(src: str, dest: str, parts: int) -> None:
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    os.makedirs(dest)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))


def test_streams_survive_restart(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    plays_dir, events_dir = os.path.join(work, "plays"), os.path.join(work, "events")
    _split(os.path.join(root, "listening_sessions.parquet"), plays_dir, 4)
    _split(os.path.join(root, "subscription_events.parquet"), events_dir, 3)
    out = os.path.join(work, "out")

    # First run sees half of the play files, then the rest arrive and the job restarts.
    staged = os.path.join(work, "arriving")
    os.makedirs(staged)
    files = sorted(os.listdir(plays_dir))
    for f in files[:2]:
        os.link(os.path.join(plays_dir, f), os.path.join(staged, f))
    aggregates.stream_hourly_plays_by_market(spark, root, out=out, source=staged, files_per_batch=1)
    ingest.sessions_incremental_ingest(spark, root, out=out, source=staged, files_per_batch=1)
    for f in files[2:]:
        os.link(os.path.join(plays_dir, f), os.path.join(staged, f))
    # a replayed file with new name: already-seen rows must not count again
    os.link(os.path.join(plays_dir, files[0]), os.path.join(staged, "replay.parquet"))

    got = aggregates.stream_hourly_plays_by_market(spark, root, out=out, source=staged, files_per_batch=1)
    assert_same(got.collect(), duck(root, aggregates.STREAM_HOURLY_PLAYS_BY_MARKET_SQL))

    table = ingest.sessions_incremental_ingest(spark, root, out=out, source=staged, files_per_batch=1)
    assert table.count() == table.select("session_id").distinct().count()
    want = duck(root, "SELECT count(DISTINCT session_id) FROM listening_sessions")[0][0]
    assert table.count() == want

    mrr = aggregates.stream_monthly_mrr_by_event(spark, root, out=out, source=events_dir, files_per_batch=1)
    assert_same(mrr.collect(), duck(root, aggregates.STREAM_MONTHLY_MRR_BY_EVENT_SQL))
    listeners = aggregates.stream_hourly_active_listeners(spark, root, out=out, source=plays_dir, files_per_batch=2)
    assert_same(listeners.collect(), duck(root, aggregates.STREAM_HOURLY_ACTIVE_LISTENERS_SQL))
    revenue = aggregates.stream_daily_revenue_by_tier(spark, root, out=out, source=plays_dir, files_per_batch=2)
    assert_same(revenue.collect(), duck(root, aggregates.STREAM_DAILY_REVENUE_BY_TIER_SQL))


def test_result_is_current_while_the_stream_runs(spark):
    root = data_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="stream-test-")
    whole, arriving, out = (os.path.join(work, name) for name in ("plays", "arriving", "out"))
    _split(os.path.join(root, "listening_sessions.parquet"), whole, 2)
    os.makedirs(arriving)
    first, second = sorted(os.listdir(whole))
    os.link(os.path.join(whole, first), os.path.join(arriving, first))

    def plays_so_far():
        result = StreamPaths.under(output_root(spark, root, out), "daily_fraud_share").result
        return spark.read.parquet(result).agg(F.sum(F.col("fraud_plays") + F.col("legit_plays"))).first()[0]

    def distinct_plays(path):
        return spark.read.parquet(path).where("listen_start_ts is not null").select("session_id").distinct().count()

    aggregates.stream_daily_fraud_share(spark, root, out=out, source=arriving, every="1 second")
    (running,) = spark.streams.active
    try:
        running.processAllAvailable()
        assert running.isActive
        assert plays_so_far() == distinct_plays(arriving)
    finally:
        running.stop()

    os.link(os.path.join(whole, second), os.path.join(arriving, second))
    got = aggregates.stream_daily_fraud_share(spark, root, out=out, source=arriving)
    assert_same(got.collect(), duck(root, aggregates.STREAM_DAILY_FRAUD_SHARE_SQL))


def test_a_replayed_batch_counts_once(spark):
    path = tempfile.mkdtemp(prefix="stream-test-")
    schema = "month string, day int, plays long, slot int, batch_id long"
    schema = spark.createDataFrame([], schema).schema
    make_table(spark, path, schema, "month", "slot")

    def add(batch_id, *rows):
        new = spark.createDataFrame(rows, "month string, day int, plays long")
        totals = add_to_totals(new, sorted({row[0] for row in rows}), batch_id, ["day"], path, schema)
        return sorted(tuple(row) for row in totals.select("month", "day", "plays").collect())

    add(0, ("2024-01", 1, 5), ("2024-02", 1, 7))
    add(1, ("2024-01", 1, 1))
    for _ in range(3):
        assert add(2, ("2024-01", 1, 10), ("2024-01", 2, 1), ("2024-02", 1, 1)) == [
            ("2024-01", 1, 16), ("2024-01", 2, 1), ("2024-02", 1, 8)]
    assert add(3, ("2024-02", 1, 1)) == [("2024-02", 1, 9)]
