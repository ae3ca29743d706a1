"""Artists whose audiences overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundcheck.operators.topk import top_k_per_group
from soundcheck.plans.base import report, rows
from soundcheck.sources.catalog import Catalog

#: Listeners, and artists on one side, in a product of matrices: they bound the memory of a task.
_LISTENERS, _ARTISTS = 10_000, 512


def _heard_together(listeners: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of artists (smaller id first) and how many of a batch's listeners heard both.

    With a row per listener and a column per artist, the product of the matrix with itself counts all pairs at once.
    """
    for batch in listeners:
        batch = batch.filter(pc.is_valid(batch["user_id"]))
        for start in range(0, batch.num_rows, _LISTENERS):
            heard = batch["artist_ids"].slice(start, _LISTENERS)
            ids, column = np.unique(pc.list_flatten(heard).to_numpy(), return_inverse=True)
            matrix = np.zeros((len(heard), len(ids)), np.float32)
            matrix[np.repeat(np.arange(len(heard)), pc.list_value_length(heard).to_numpy()), column] = 1
            for first in range(0, len(ids), _ARTISTS):
                both = np.triu(matrix[:, first:first + _ARTISTS].T @ matrix[:, first:], 1)
                one, other = np.nonzero(both)
                found = [ids[first + one], ids[first + other], both[one, other].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["artist_id", "other_artist_id", "shared_listeners"])


@report
def artist_audience_overlap(t: Catalog, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` others whose listeners are most alike: those in both audiences as a
    share of those in either (ties by artist id), for related-artist pages and joint campaigns.

    Plays are first reduced to one row per listener with the artists heard.  Pairs of a listener's artists
    are counted where they arise, thousands of listeners at a time: the artists table is small and of
    fixed size, so there are only so many pairs, and one count for each travels, not one row per listener.
    """
    artists = t.artists.select("artist_id", "artist_name")
    heard = t.sessions.join(artists.select("artist_id"), "artist_id", "left_semi").select("user_id", "artist_id").distinct()
    audience = heard.groupBy("artist_id").agg(rows().alias("listeners"))
    shared = (
        heard.groupBy("user_id").agg(F.collect_list("artist_id").alias("artist_ids"))
        .mapInArrow(_heard_together, "artist_id long, other_artist_id long, shared_listeners long")
        .groupBy("artist_id", "other_artist_id").agg(F.sum("shared_listeners").alias("shared_listeners"))
    )
    one, other = F.col("artist_id"), F.col("other_artist_id")
    sides = F.array(F.struct(one, other), F.struct(other.alias("artist_id"), one.alias("other_artist_id")))
    either_way = shared.select(F.explode(sides).alias("_pair"), "shared_listeners").select("_pair.*", "shared_listeners")
    others = audience.join(artists, "artist_id").select(
        F.col("artist_id").alias("other_artist_id"), F.col("artist_name").alias("other_artist_name"), F.col("listeners").alias("other_listeners"))
    in_either = F.col("listeners") + F.col("other_listeners") - F.col("shared_listeners")
    alike = either_way.join(audience, "artist_id").join(others, "other_artist_id").withColumn("similarity", F.col("shared_listeners") / in_either)
    ranked = top_k_per_group(alike, ["artist_id"], [F.col("similarity").desc(), F.col("other_artist_id")], k)
    return ranked.select("artist_id", "rank", "other_artist_id", "other_artist_name", "shared_listeners", "similarity").orderBy("artist_id", "rank")


ARTIST_AUDIENCE_OVERLAP_SQL = """
WITH h AS (SELECT DISTINCT user_id, artist_id FROM listening_sessions WHERE artist_id IN (SELECT artist_id FROM artists)),
n AS (SELECT artist_id, count(*) AS listeners FROM h GROUP BY 1),
b AS (SELECT x.artist_id, y.artist_id AS other_artist_id, count(*) AS shared_listeners
      FROM h x JOIN h y ON y.user_id = x.user_id AND y.artist_id <> x.artist_id GROUP BY 1, 2),
s AS (SELECT b.*, shared_listeners / (x.listeners + y.listeners - shared_listeners) AS similarity
      FROM b JOIN n x ON x.artist_id = b.artist_id JOIN n y ON y.artist_id = b.other_artist_id),
r AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, other_artist_id)::INT AS rank FROM s)
SELECT r.artist_id, rank, other_artist_id, a.artist_name AS other_artist_name, shared_listeners, similarity
FROM r JOIN artists a ON a.artist_id = r.other_artist_id WHERE rank <= 10
"""
