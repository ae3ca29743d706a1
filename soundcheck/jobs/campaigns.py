"""Lists and statements for other teams, written as tables.  A rerun replaces them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundcheck.jobs.output import output_root, write_table
from soundcheck.plans import alerts, forecast, geography, royalties


def royalty_statement_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the monthly royalty statement per artist."""
    return write_table(royalties.artist_royalty_statement(spark, root), output_root(spark, root, out), "artist_royalty_statement")


def intervention_list_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the list of listeners at risk of leaving, with the action to take."""
    return write_table(alerts.churn_intervention_list(spark, root), output_root(spark, root, out), "churn_intervention_list")


def market_playlists_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the playlist of each market."""
    return write_table(geography.market_playlists(spark, root), output_root(spark, root, out), "market_playlists")


def play_forecast_build(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the forecast of each market's plays for the coming quarter."""
    return write_table(forecast.market_play_forecast(spark, root), output_root(spark, root, out), "market_play_forecast")
