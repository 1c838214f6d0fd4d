"""Build the route tables from their source feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hashmark.plans.identity.resolution import build_crosswalk
from hashmark.plans.routes import estimate, weekly
from hashmark.settings import MIN_ROUTES, ROUTE_SEASONS
from hashmark.sources.feeds import Feeds


def load_game_routes(feeds: Feeds, seasons: Sequence[int] = ROUTE_SEASONS) -> DataFrame:
    """Load estimated routes per snap row, from which all other route tables are aggregated."""
    shares = estimate.select_receiver_snaps(feeds.snaps(seasons))
    dropbacks = estimate.count_weekly_dropbacks(feeds.plays(seasons))
    return estimate.compute_game_routes(
        shares, dropbacks, build_crosswalk(feeds.registry())
    )


def load_player_weeks(
    feeds: Feeds, seasons: Sequence[int] = ROUTE_SEASONS
) -> DataFrame:
    """Load routes, targets and yards per player and week."""
    return weekly.player_weeks(
        load_game_routes(feeds, seasons), feeds.weekly_stats(seasons)
    )


def load_yprr(
    feeds: Feeds, seasons: Sequence[int] = ROUTE_SEASONS, min_routes: float = MIN_ROUTES
) -> DataFrame:
    """Load the unsorted route efficiency table. Its four feeds are validated eagerly but read lazily."""
    routes = estimate.aggregate_season_routes(load_game_routes(feeds, seasons))
    return estimate.yprr(
        routes,
        estimate.aggregate_season_production(feeds.weekly_stats(seasons)),
        min_routes,
    )
