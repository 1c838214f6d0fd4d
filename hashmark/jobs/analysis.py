"""Jobs that publish analysis tables and quarantine invalid rows."""

import logging

from pyspark.sql import DataFrame

from hashmark.plans.identity.resolution import build_crosswalk
from hashmark.plans.plays.teams import receiver_sketches
from hashmark.plans.quality.checks import ValidationResult, validate_snaps
from hashmark.plans.valuation import leagues, projections
from hashmark.plans.weekly.form import pregame_form
from hashmark.plans.weekly.usage import week_facts
from hashmark.settings import PROJECTION_SEASON
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds

log = logging.getLogger(__name__)

CLEAN_SNAPS = "snaps_clean"
QUARANTINED_SNAPS = "snaps_quarantine"
WEEK_FACTS = "player_week_facts"
PREGAME_FORM = "pregame_form"
LEAGUE_PRICES = "league_auction_values"
UNPRICED_LEAGUES = "unpriced_leagues"
RECEIVER_SKETCHES = "receiver_sketches"


def quarantine_snaps(feeds: Feeds, namespace: Namespace) -> ValidationResult:
    """Split the snap feed into a clean table and a quarantine table of full rows with rejection reasons."""
    accepted_df, rejected_df = validate_snaps(feeds.snaps())
    namespace.replace_all({CLEAN_SNAPS: accepted_df, QUARANTINED_SNAPS: rejected_df})
    return ValidationResult(
        namespace.read(CLEAN_SNAPS), namespace.read(QUARANTINED_SNAPS)
    )


def parse_projections(feeds: Feeds, quarantine_path: str) -> DataFrame:
    """Parse all projections into typed stats. Malformed lines are written to ``quarantine_path``, a new folder."""
    parsed_df = projections.with_stat_map(feeds.projections(season_type=None))
    projections.find_malformed_lines(parsed_df).write.parquet(quarantine_path)
    log.info("Set unreadable stat lines aside in %s", quarantine_path)
    return projections.explode_stats(parsed_df)


def refresh_week_facts(feeds: Feeds, namespace: Namespace) -> DataFrame:
    """Replace the table that combines stats, snaps, tracking and opportunity per player and week."""
    crosswalk_df = build_crosswalk(feeds.registry())
    facts_df = week_facts(
        feeds.weekly_stats(),
        feeds.snaps(),
        feeds.tracking("receiving"),
        feeds.opportunity(),
        crosswalk_df,
    )
    namespace.replace(WEEK_FACTS, facts_df)
    return namespace.read(WEEK_FACTS)


def refresh_pregame_form(feeds: Feeds, namespace: Namespace) -> DataFrame:
    """Replace the table of point-in-time player scoring as of each kickoff."""
    namespace.replace(PREGAME_FORM, pregame_form(feeds.weekly_stats(), feeds.plays()))
    return namespace.read(PREGAME_FORM)


def refresh_league_prices(
    feeds: Feeds, namespace: Namespace, season: int = PROJECTION_SEASON
) -> DataFrame:
    """Replace the per-league auction values and the table of leagues that can't be priced."""
    rules = feeds.league_rules()
    forecasts_df = projections.join_player_details(
        projections.extract_forecasts(feeds.projections(season)), feeds.directory()
    )
    namespace.replace(LEAGUE_PRICES, leagues.price_leagues(forecasts_df, rules))
    prices_df = namespace.read(LEAGUE_PRICES)
    if unpriced_count := namespace.replace(
        UNPRICED_LEAGUES, leagues.unpriced_leagues(rules, prices_df)
    ):
        log.warning(
            "%d leagues can't be priced; see %s.%s",
            unpriced_count,
            namespace.name,
            UNPRICED_LEAGUES,
        )
    return prices_df


def refresh_receiver_sketches(feeds: Feeds, namespace: Namespace) -> DataFrame:
    """Replace the sketches used to estimate distinct receiver counts without rescanning the plays."""
    namespace.replace(RECEIVER_SKETCHES, receiver_sketches(feeds.plays()))
    return namespace.read(RECEIVER_SKETCHES)
