"""Recommendations: complete, unheard, and better than the most popular tracks."""

from pyspark.sql import functions as F

from soundcheck.models.recommendations import numbered, recommended_tracks, track_recommendations
from tests.conftest import data_dir


def test_recommended_tracks_beat_popular_ones_on_later_plays(spark, tmp_path):
    plays = spark.read.parquet(f"{data_dir('sf0.01')}/library_plays.parquet")
    early = plays.where("play_ts < timestamp_ntz'2024-07-01'").select("user_id", "track_id").cache()
    later = {tuple(r) for r in plays.where("play_ts >= timestamp_ntz'2024-07-01'").select("user_id", "track_id").distinct().collect()}
    known = {tuple(r) for r in early.distinct().collect()}
    popular = [r.track_id for r in early.groupBy("track_id").agg(F.count_distinct("user_id").alias("n")).orderBy(F.desc("n"), "track_id").collect()]
    plain = sum((user, track) in later for user in {u for u, _ in known} for track in [x for x in popular if (user, x) not in known][:10])
    found = [(r.user_id, r.track_id) for r in recommended_tracks(early, early, str(tmp_path)).collect()]
    assert len(found) == len(set(found)) == 10 * len({u for u, _ in known}) and not known & set(found)
    assert sum(pair in later for pair in found) > 1.5 * plain


def test_every_listener_gets_unheard_tracks(spark, tmp_path):
    root = data_dir("sf0.01")
    found = track_recommendations(spark, root, str(tmp_path)).cache()
    heard = spark.read.parquet(f"{root}/listening_sessions.parquet").select("user_id", "track_id")
    listeners = heard.select("user_id").union(spark.read.parquet(f"{root}/library_plays.parquet").select("user_id")).distinct()
    assert found.select("user_id").distinct().count() == listeners.count()
    assert found.join(heard, ["user_id", "track_id"], "left_semi").isEmpty()


def test_numbers_have_no_gaps(spark):
    keys = [(f"k{i % 700}",) for i in range(2000)] + [(None,)]
    found = numbered(spark.createDataFrame(keys, "name string"), "n").collect()
    assert sorted(r.n for r in found) == list(range(700)) and len({r.name for r in found}) == 700
