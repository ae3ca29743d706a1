"""Visits, in one go and as a stream whose late plays join what was apart.  All rows are made up for the tests."""

import datetime as dt
import os
import random

from soundcheck.plans.visits import listening_visits
from soundcheck.sources.schemas import PLAYS
from soundcheck.streaming.visits import stream_listening_visits
from tests.builders import PLAY_DEFAULTS
from tests.plan_metrics import counted

START = dt.datetime(2024, 1, 31, 22)
MINUTE = dt.timedelta(minutes=1)


def plain_visits(plays):
    found = []
    for user, at, session, track in sorted(set(plays)):
        if not found or found[-1][0] != user or at - found[-1][2] >= 30 * MINUTE:
            found.append([user, at, at, set(), set()])
        found[-1][2] = at
        found[-1][3].add(session)
        found[-1][4].add(track)
    return {(user, a, b, len(sessions), len(tracks)) for user, a, b, sessions, tracks in found}


def some_plays(seed, n=400):
    rng = random.Random(seed)
    return [(rng.randint(1, 4), START + rng.randint(0, 6000) * MINUTE, f"s{i}", rng.randint(1, 9)) for i in range(n)]


def test_visits_go_on_over_midnight_until_a_pause(spark):
    row = "user_id long, listen_start_ts timestamp_ntz, session_id string, track_id long"
    plays = some_plays(1) + [(9, START + i * 29 * MINUTE, f"long{i}", i % 3) for i in range(150)] + [(8, START, "x", 1), (8, START + 30 * MINUTE, "y", 1)]
    found = listening_visits(spark.createDataFrame(plays + plays[:50] + [(5, None, "no start", 1)], row))
    assert sorted(map(tuple, found.collect())) == sorted(plain_visits(plays))


def test_plays_of_a_week_travel_once_with_all_their_columns(spark):
    row = "user_id long, listen_start_ts timestamp_ntz, session_id string, track_id long"
    plays = [(u, dt.datetime(2024, 1, 31, 12) + i * 20 * MINUTE, f"{u}-{i}", i % 5) for u in range(40) for i in range(0, 50, 1 + u % 3)]
    plays += [(50, dt.datetime(2024, 2, 4, 23, 50) + i * 20 * MINUTE, f"50-{i}", i) for i in range(3)]  # from one week to the next
    found = listening_visits(spark.createDataFrame(plays, row))
    assert sorted(map(tuple, found.collect())) == sorted(plain_visits(plays))
    # Only the visit that goes on from one week to the next travels again.
    assert counted(found, "Exchange", "shuffleRecordsWritten") <= len(plays) + 50


def test_late_plays_join_visits_and_a_restart_counts_nothing_twice(spark, tmp_path):
    plays = some_plays(2)
    plays += [(7, START + m * MINUTE, f"late{m}", m) for m in (0, 40, 80)]
    random.Random(3).shuffle(plays)
    plays.append((7, START + 20 * MINUTE, "joins two", 5))  # arrives last
    arriving = tmp_path / "arriving"
    arriving.mkdir()

    def arrive(name, rows):
        full = [tuple({**PLAY_DEFAULTS, "user_id": u, "listen_start_ts": at, "session_id": s, "track_id": t}.values()) for u, at, s, t in rows]
        frame = spark.createDataFrame([tuple(dict(zip(PLAY_DEFAULTS, r))[c] for c in PLAYS.names) for r in full], PLAYS).coalesce(1)
        frame.write.parquet(str(tmp_path / name))
        (file,) = (f for f in os.listdir(tmp_path / name) if f.endswith(".parquet"))
        os.link(tmp_path / name / file, arriving / f"{name}.parquet")

    def run():
        found = stream_listening_visits(spark, "unused", str(tmp_path / "out"), str(arriving), files_per_batch=1).collect()
        assert len(found) == len(set(found))
        return {tuple(r) for r in found}

    arrive("a", plays[:150])
    arrive("b", plays[150:-1])
    assert run() == plain_visits(plays[:-1])
    arrive("c", [plays[-1]])
    arrive("d", plays[:30])  # sent again
    assert run() == plain_visits(plays) == run()
    arrive("e", [(7, None, "no start", 1)])
    assert run() == plain_visits(plays)


def test_visits_near_the_edge_of_a_week(spark):
    row = "user_id long, listen_start_ts timestamp_ntz, session_id string, track_id long"
    monday = dt.datetime(2024, 2, 5)
    minutes = {1: (-60, -31, -2, 27, 56, 90), 2: (-30, 0), 3: (-29, 0, 30), 4: (-1,), 5: (29, 31), 6: range(-9000, 12000, 29), 7: (-50, -20, -20, 5)}
    plays = [(user, monday + m * MINUTE, f"{user}-{i % 7}", i % 3) for user, ms in minutes.items() for i, m in enumerate(ms)]
    assert sorted(map(tuple, listening_visits(spark.createDataFrame(plays, row)).collect())) == sorted(plain_visits(plays))
