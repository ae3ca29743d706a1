"""Small hand-built tables for edge-case tests.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from soundcheck.sources.catalog import Catalog
from soundcheck.sources.schemas import SCHEMAS

PLAY_DEFAULTS = dict(
    session_id=None, user_id=1, track_id=1, artist_id=1, genre_id=1, device_id=1, country_code="US",
    listen_start_ts=dt.datetime(2024, 1, 1, 12), session_weekday="Monday", listen_seconds=100.0,
    skipped=False, new_artist_discovered=False, subscription_tier="Free",
    estimated_revenue_usd=Decimal("0.001000"),
)
EVENT_DEFAULTS = dict(event_id=None, user_id=1, event_ts=dt.datetime(2024, 1, 1), event_type="churn",
                      from_tier="Premium", to_tier=None, mrr_change_usd=Decimal("-10.99"))
USER_DEFAULTS = dict(user_id=1, age=30, subscription_tier="Free", is_fraud_cluster=False, country_code="US",
                     registered_ts=dt.datetime(2020, 1, 1))


def _rows(defaults: dict, rows: list[dict], id_col: str | None) -> list[tuple]:
    out = []
    for i, r in enumerate(rows):
        full = {**defaults, **r}
        if id_col and full[id_col] is None:
            full[id_col] = f"id{i:05d}"
        out.append(tuple(full[k] for k in defaults))
    return out


def catalog(spark: SparkSession, plays=(), events=(), users=(), tracks=(), artists=(), genres=(),
            countries=(), devices=(), plans=()) -> Catalog:
    frames = {
        "listening_sessions": _rows(PLAY_DEFAULTS, list(plays), "session_id"),
        "subscription_events": _rows(EVENT_DEFAULTS, list(events), "event_id"),
        "users": _rows(USER_DEFAULTS, list(users), None),
        "tracks": list(tracks),
        "artists": list(artists),
        "genres": list(genres),
        "countries": list(countries),
        "devices": list(devices),
        "plans": list(plans),
    }
    return Catalog.from_frames(spark, {
        name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()
    })
