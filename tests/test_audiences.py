"""Artists whose audiences overlap, on plays made up for the tests."""

import random
from itertools import combinations

from soundcheck.plans.audiences import artist_audience_overlap
from tests.builders import catalog


def test_pairs_of_artists_are_counted_in_one_go_for_many_listeners(spark):
    rng = random.Random(1)
    heard = {(rng.randint(1, 60), rng.choice([2, 3, 5, 8, 2**40])) for _ in range(150)}
    plays = [dict(user_id=u, artist_id=a) for u, a in [*heard, *list(heard)[:40], (1, 99), (2, None)]]
    artists = [(a, f"A{a}", "X", 2000, 1) for a in (2, 3, 5, 8, 2**40, 7)]
    found = artist_audience_overlap(catalog(spark, plays=plays, artists=artists), k=10)
    audience = {a: {u for u, x in heard if x == a} for _, a in heard}
    expected = {}
    for a, b in combinations(sorted(audience), 2):
        if both := len(audience[a] & audience[b]):
            expected[a, b] = expected[b, a] = (both, both / len(audience[a] | audience[b]))
    assert {(r.artist_id, r.other_artist_id): (r.shared_listeners, r.similarity) for r in found.collect()} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Join [user_id" not in plan  # a listener's artists are not paired row by row
