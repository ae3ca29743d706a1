"""soundcheck: Spark analytics for a subscription music-streaming service.

Every report is a lazy Spark DataFrame built from a :class:`~soundcheck.sources.Catalog`
of the nine raw tables (plays, subscription events, users, tracks, artists, genres,
markets, devices and plans).  Nothing is collected to the driver; callers decide
whether to ``show``, ``write`` or ``collect`` the result.
"""

from soundcheck.sources.catalog import Catalog, MissingTableError

__all__ = ["Catalog", "MissingTableError"]
