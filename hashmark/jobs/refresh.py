"""Full-refresh jobs that replace their target tables.

Each job builds the plans for all of its tables, which validates all inputs, before writing anything. It
publishes only after every write succeeds, then returns the stored tables. With ``dry_run`` it returns the same
rows without modifying the namespace.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from hashmark.plans.curated import tables as curated
from hashmark.plans.routes.estimate import YPRR_DESCRIPTION, sort_by_season_and_yprr
from hashmark.plans.routes.inputs import load_yprr
from hashmark.plans.valuation.inputs import load_auction_values
from hashmark.session import run_concurrently
from hashmark.settings import (
    CURRENT_SEASON,
    DEFAULT_LEAGUE,
    ID_OVERRIDES,
    MIN_ROUTES,
    PROJECTION_SEASON,
    ROUTE_SEASONS,
    League,
)
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds
from hashmark.sources.schemas import TRACKING_FEEDS

YPRR_TABLE = "yprr_proxy"
AUCTION_TABLE = "player_auction_values"

CURATED_TABLES: dict[str, Callable[[Feeds, int], DataFrame]] = {
    "players": lambda feeds, _: curated.players(feeds.registry(), feeds.platform_ids()),
    "player_stats": lambda feeds, season: curated.player_stats(
        feeds.weekly_stats(season)
    ),
    "snap_counts": lambda feeds, season: curated.snap_counts(feeds.snaps(season)),
    "nextgen_stats": lambda feeds, season: curated.nextgen_stats(
        feeds.tracking(stat_type, season) for stat_type in TRACKING_FEEDS
    ),
    "ff_opportunity": lambda feeds, season: curated.opportunity(
        feeds.opportunity(season)
    ),
}


def refresh_curated(
    feeds: Feeds,
    namespace: Namespace,
    season: int = CURRENT_SEASON,
    *,
    tables: Sequence[str] = tuple(CURATED_TABLES),
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Replace the given curated tables (all by default) with one season's rows."""
    table_dfs = dict(
        zip(
            tables,
            run_concurrently(
                feeds.spark, lambda name: CURATED_TABLES[name](feeds, season), tables
            ),
        )
    )
    return table_dfs if dry_run else _publish(namespace, table_dfs)


def refresh_yprr(
    feeds: Feeds,
    namespace: Namespace,
    seasons: Sequence[int] | None = None,
    *,
    min_routes: float = MIN_ROUTES,
    dry_run: bool = False,
) -> DataFrame:
    """Replace the route efficiency table and set its description. Uses ``ROUTE_SEASONS`` if no seasons are given."""
    yprr_df = load_yprr(feeds, seasons or ROUTE_SEASONS, min_routes)
    return sort_by_season_and_yprr(
        yprr_df
        if dry_run
        else _publish(namespace, {YPRR_TABLE: sort_by_season_and_yprr(yprr_df)})[
            YPRR_TABLE
        ]
    )


def refresh_default(
    feeds: Feeds,
    namespace: Namespace,
    season: int = CURRENT_SEASON,
    route_seasons: Sequence[int] = ROUTE_SEASONS,
    *,
    dry_run: bool = False,
) -> dict[str, DataFrame]:
    """Refresh the curated tables and the route efficiency table. Auction values are refreshed by a separate job."""
    table_dfs = refresh_curated(feeds, namespace, season, dry_run=True)
    table_dfs[YPRR_TABLE] = refresh_yprr(feeds, namespace, route_seasons, dry_run=True)
    if dry_run:
        return table_dfs
    published_dfs = _publish(namespace, table_dfs)
    return published_dfs | {
        YPRR_TABLE: sort_by_season_and_yprr(published_dfs[YPRR_TABLE])
    }


def refresh_auction_values(
    feeds: Feeds,
    namespace: Namespace,
    season: int = PROJECTION_SEASON,
    league: League = DEFAULT_LEAGUE,
    *,
    overrides: Mapping[str, str] = ID_OVERRIDES,
    as_of: datetime | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Replace the table of ranked, priced and tiered players.

    Raises ``ZeroValuePoolError`` and leaves the stored table unchanged if no player has value over replacement.
    """
    # The ranking step already sorted the rows, and they are written in that order.
    auction_df = load_auction_values(feeds, season, league, overrides, as_of)
    return (
        auction_df
        if dry_run
        else _publish(namespace, {AUCTION_TABLE: auction_df})[AUCTION_TABLE]
    ).orderBy("rank")


def _publish(
    namespace: Namespace, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: namespace.read(name)
        for name in namespace.replace_all(tables, {YPRR_TABLE: YPRR_DESCRIPTION})
    }
