"""Readers for the raw tables: declared schemas and a lazily loaded catalog."""

from soundcheck.sources.catalog import Catalog, MissingTableError
from soundcheck.sources.schemas import SCHEMAS, TABLES

__all__ = ["Catalog", "MissingTableError", "SCHEMAS", "TABLES"]
