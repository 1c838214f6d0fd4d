"""Player analytics for gridiron feeds on Apache Spark."""

from hashmark.jobs.refresh import (
    refresh_auction_values,
    refresh_curated,
    refresh_default,
    refresh_yprr,
)
from hashmark.session import build_session
from hashmark.settings import League
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds

__all__ = [
    "Feeds",
    "League",
    "Namespace",
    "build_session",
    "refresh_auction_values",
    "refresh_curated",
    "refresh_default",
    "refresh_yprr",
]
