"""Unheard tracks for each listener, from what listeners with a like taste play.

Alternating least squares gives every listener and track a short vector; their product says how
well they suit each other.  Multiplying all listeners with all tracks would grow with the square of the
service, so similar tracks are put on shelves, a fixed number of the best known ones on each, and a
listener is only offered tracks from the few shelves nearest to their taste.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundcheck.jobs.output import output_root, write_table
from soundcheck.operators.topk import top_k_per_group
from soundcheck.sources.catalog import Catalog

#: Length of the vectors, number of shelves, tracks on each, and shelves that a listener is offered.
RANK = 16
SHELVES = 64
SHELF_TRACKS = 200
SHELVES_EACH = 8

_NUMBER_PARTS = 1024


def numbered(keys: DataFrame, number: str) -> DataFrame:
    """The distinct values of a one-column table, numbered from 0 without gaps.

    Values are numbered within parts by hash, after all values of the parts before, so no task
    has to see them all.
    """
    (key,) = keys.columns
    parts = keys.where(F.col(key).isNotNull()).distinct().withColumn("_part", F.pmod(F.xxhash64(key), F.lit(_NUMBER_PARTS)))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return parts.withColumn("_nth", nth).join(F.broadcast(offsets), "_part").select(key, (F.col("_before") + F.col("_nth")).cast("int").alias(number))


def _chooser(shelf: pd.DataFrame, average: list[float], k: int, shelves_each: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    tracks, groups = shelf["track_id"].to_numpy(), shelf["shelf"].to_numpy()
    vectors = np.stack(shelf["features"].to_numpy())
    labels = np.unique(groups)
    middles = np.stack([vectors[groups == g].mean(axis=0) for g in labels])

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for listeners in batches:
            rows = []
            for user, taste, heard in zip(listeners["user_id"], listeners["taste"], listeners["heard"]):
                taste = np.asarray(average if taste is None else taste)
                order = np.argsort(-(middles @ taste), kind="stable")
                open_to = np.flatnonzero(~np.isin(tracks, [] if heard is None else heard))
                near = open_to[np.isin(groups[open_to], labels[order[:shelves_each]])]
                near = near if len(near) >= k else open_to  # nearly all of the nearest shelves is known
                score = vectors[near] @ taste
                best = np.lexsort((tracks[near], -score))[:k]
                rows += [(user, rank, tracks[near[i]], score[i]) for rank, i in enumerate(best, 1)]
            yield pd.DataFrame(rows, columns=["user_id", "rank", "track_id", "score"])

    return choose


def recommended_tracks(liked: DataFrame, heard: DataFrame, work: str, k: int = 10, shelves: int = SHELVES,
                       shelf_tracks: int = SHELF_TRACKS, shelves_each: int = SHELVES_EACH) -> DataFrame:
    """``k`` tracks for each listener in ``heard``: ``user_id``, ``rank``, ``track_id`` and ``score``.

    ``liked`` and ``heard`` have one row per play with ``user_id`` and ``track_id``.  Tastes are learned from ``liked``;
    tracks in ``heard`` are not recommended again.  Listeners without liked plays are taken for average ones.
    Intermediate tables go under the folder ``work``.
    """
    users = write_table(numbered(liked.select("user_id"), "user"), work, "recommender_users")
    tracks = write_table(numbered(liked.select("track_id"), "track"), work, "recommender_tracks")
    counts = liked.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).cast("float").alias("plays"))
    ratings = write_table(counts.join(users, "user_id").join(tracks, "track_id").select("user", "track", "plays"), work, "recommender_ratings")
    model = ALS(rank=RANK, maxIter=10, regParam=0.1, alpha=10.0, implicitPrefs=True, seed=7, userCol="user", itemCol="track", ratingCol="plays").fit(ratings)
    tastes = write_table(model.userFactors.join(users, F.col("id") == F.col("user")).select("user_id", F.col("features").alias("taste")), work, "listener_tastes")
    vectors = write_table(
        model.itemFactors.join(tracks, F.col("id") == F.col("track")).select("track_id", "features"), work, "track_vectors")
    on_shelves = KMeans(k=shelves, seed=7, featuresCol="vector", predictionCol="shelf").fit(
        vectors.select(array_to_vector("features").alias("vector"))).transform(vectors.withColumn("vector", array_to_vector("features")))
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    best_known = top_k_per_group(on_shelves.withColumn("_length", length), ["shelf"], [F.col("_length").desc(), F.col("track_id")], shelf_tracks)
    shelf = best_known.select("track_id", "shelf", "features").orderBy("track_id").toPandas()  # at most shelves * shelf_tracks rows
    average = tastes.agg(F.array(*[F.avg(F.col("taste")[i]) for i in range(RANK)])).first()[0]

    offered = F.broadcast(liked.sparkSession.createDataFrame([(int(i),) for i in shelf["track_id"]], "track_id long").withColumn("_offered", F.col("track_id")))
    known = heard.join(offered, "track_id", "left").groupBy("user_id").agg(F.collect_set("_offered").alias("heard"))
    return known.join(tastes, "user_id", "left").select("user_id", "taste", "heard").mapInPandas(
        _chooser(shelf, average, k, shelves_each), "user_id long, rank int, track_id long, score double")


def track_recommendations(spark: SparkSession, root: str, out: str | None = None, k: int = 10) -> DataFrame:
    """``k`` unheard tracks for every listener, learned from the tracks that listeners pick for their own library."""
    t = Catalog.load(spark, root)
    liked = t.library_plays.select("user_id", "track_id")
    heard = liked.union(t.sessions.select("user_id", "track_id"))
    return recommended_tracks(liked, heard, output_root(spark, root, out), k)
