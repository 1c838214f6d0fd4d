"""Loaders that build the valuation tables from their source feeds."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from hashmark.plans.identity.resolution import resolve_ids
from hashmark.plans.valuation import prices, projections, rankings
from hashmark.settings import DEFAULT_LEAGUE, ID_OVERRIDES, PROJECTION_SEASON, League
from hashmark.sources.feeds import Feeds, Seasons


def load_scored_projections(
    feeds: Feeds, seasons: Seasons = PROJECTION_SEASON, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Load regular-season forecasts with league points and player directory details."""
    return projections.score_forecasts(
        projections.extract_forecasts(feeds.projections(seasons)),
        feeds.directory(),
        league,
    )


def load_player_values(
    feeds: Feeds, season: int = PROJECTION_SEASON, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Load player values, omitting names and canonical IDs because ranking and pricing don't need them."""
    scored = load_scored_projections(feeds, season, league).select(
        "sleeper_id", "position", "age", "proj_pts"
    )
    return rankings.value_players(scored, league)


def load_auction_values(
    feeds: Feeds,
    season: int = PROJECTION_SEASON,
    league: League = DEFAULT_LEAGUE,
    overrides: Mapping[str, str] = ID_OVERRIDES,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the auction table: score projections, resolve IDs, adjust for age, rank, price and assign tiers."""
    resolved = resolve_ids(
        load_scored_projections(feeds, season, league),
        feeds.registry(),
        overrides,
        league.positions,
    )
    valued = rankings.value_players(resolved.drop("season", "team", "method"), league)
    return prices.build_auction_table(
        prices.price_players(rankings.rank_players(valued), league), season, as_of
    )
