"""Declared schemas of the nine raw tables of the star schema, and of the log of library plays.

Columns are bound by name, never by position.  Ids are ``bigint``, timestamps carry no
zone, play revenue is ``decimal(18,6)`` (a play earns well under a cent, so it is never
rounded to cents) and MRR and prices are ``decimal(18,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()
_TS = T.TimestampNTZType()
REVENUE = T.DecimalType(18, 6)
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PLAYS = _struct(
    ("session_id", _S),
    ("user_id", _L),
    ("track_id", _L),
    ("artist_id", _L),
    ("genre_id", _L),
    ("device_id", _L),
    ("country_code", _S),
    ("listen_start_ts", _TS),
    ("session_weekday", _S),
    ("listen_seconds", _D),
    ("skipped", _B),
    ("new_artist_discovered", _B),
    ("subscription_tier", _S),
    ("estimated_revenue_usd", REVENUE),
)

EVENTS = _struct(
    ("event_id", _S),
    ("user_id", _L),
    ("event_ts", _TS),
    ("event_type", _S),
    ("from_tier", _S),
    ("to_tier", _S),
    ("mrr_change_usd", MONEY),
)

USERS = _struct(
    ("user_id", _L),
    ("age", _I),
    ("subscription_tier", _S),
    ("is_fraud_cluster", _B),
    ("country_code", _S),
    ("registered_ts", _TS),
)

TRACKS = _struct(
    ("track_id", _L),
    ("artist_id", _L),
    ("genre_id", _L),
    ("title", _S),
    ("duration_seconds", _I),
    ("release_date", T.DateType()),
    ("is_algorithmic_recommendation", _B),
)

ARTISTS = _struct(
    ("artist_id", _L),
    ("artist_name", _S),
    ("home_country", _S),
    ("debuts_year", _I),
    ("genre_id", _L),
)

GENRES = _struct(("genre_id", _L), ("genre_name", _S))

COUNTRIES = _struct(
    ("country_code", _S),
    ("country_name", _S),
    ("region", _S),
    ("continent", _S),
)

DEVICES = _struct(("device_id", _L), ("device_type", _S), ("os_name", _S))

PLANS = _struct(
    ("plan_id", _L),
    ("plan_name", _S),
    ("monthly_price_usd", MONEY),
    ("max_accounts", _I),
    ("ad_supported", _B),
    ("offline_listening", _B),
)

LIBRARY_PLAYS = _struct(
    ("play_id", _S),
    ("user_id", _L),
    ("track_id", _L),
    ("play_ts", _TS),
    ("listen_seconds", _D),
)

SCHEMAS: dict[str, T.StructType] = {
    "listening_sessions": PLAYS,
    "subscription_events": EVENTS,
    "users": USERS,
    "tracks": TRACKS,
    "artists": ARTISTS,
    "genres": GENRES,
    "countries": COUNTRIES,
    "devices": DEVICES,
    "plans": PLANS,
}

#: The star schema.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Plays that listeners picked from their own library are logged apart from the star schema.
SCHEMAS["library_plays"] = LIBRARY_PLAYS


# File stems of the dashboard export layout (one CSV per table), accepted as a fallback
# when a table is not found under its own name.
EXPORT_FILE_STEMS = {
    "listening_sessions": "fact_listening_session",
    "subscription_events": "fact_subscription_event",
    "users": "dim_user",
    "tracks": "dim_track",
    "artists": "dim_artist",
    "genres": "dim_genre",
    "countries": "dim_country",
    "devices": "dim_device",
    "plans": "dim_subscription_plan",
}
