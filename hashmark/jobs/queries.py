"""Query wrappers for the batch jobs. Each publishes to a new scratch namespace and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.jobs import analysis, refresh
from hashmark.operators.relational import union_by_name
from hashmark.plans.plays.teams import estimate_distinct_receivers
from hashmark.scratch import materialize, new_scratch_path
from hashmark.settings import CURRENT_SEASON, ROUTE_SEASONS
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds
from hashmark.sources.landing import land_feeds, season_inventory


def refresh_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default refresh and return the row counts of its six tables."""
    namespace = Namespace.scratch(spark)
    refresh.refresh_default(Feeds(spark, data_dir), namespace)
    return namespace.row_counts()


def refresh_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the curated tables for last season, then the current one, and return their sizes after each run."""
    feeds = Feeds(spark, data_dir)
    namespace = Namespace.scratch(spark)
    reports = []
    for season in (CURRENT_SEASON - 1, CURRENT_SEASON):
        inventory_df = namespace.inventory(
            refresh.refresh_curated(feeds, namespace, season)
        )
        reports.append(
            materialize(
                inventory_df.selectExpr(
                    f"{season} AS season", "table_id", "row_count", "column_count"
                )
            )
        )
    return union_by_name(reports)


def refresh_yprr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the route efficiency table."""
    return refresh.refresh_yprr(Feeds(spark, data_dir), Namespace.scratch(spark))


def refresh_auction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of ranked, priced and tiered players."""
    return refresh.refresh_auction_values(
        Feeds(spark, data_dir), Namespace.scratch(spark)
    )


def players_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill-position players with their ids on other platforms."""
    return _build_curated_table(spark, data_dir, "players")


def player_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's stat lines, ranked within each week and position."""
    return _build_curated_table(spark, data_dir, "player_stats")


def snap_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's snap counts for skill positions."""
    return _build_curated_table(spark, data_dir, "snap_counts")


def nextgen_stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's passing, receiving and rushing tracking stats in one table."""
    return _build_curated_table(spark, data_dir, "nextgen_stats")


def opportunity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest opportunity model's current-season output for skill positions."""
    return _build_curated_table(spark, data_dir, "ff_opportunity")


def land_season_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all game feeds, reload the current season, and return an inventory of the season partitions."""
    source = Feeds(spark, data_dir)
    landing_path = new_scratch_path(spark, "landed")
    land_feeds(source, landing_path)
    return season_inventory(
        land_feeds(source, landing_path, CURRENT_SEASON), ROUTE_SEASONS
    )


def validate_snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined snap rows with their rejection reasons."""
    rejected_df = analysis.quarantine_snaps(
        Feeds(spark, data_dir), Namespace.scratch(spark)
    ).rejected
    return rejected_df.select(
        "game_id", "season", "week", "team", "pfr_player_id", "offense_pct", "reason"
    )


def parse_projection_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per projected stat, quarantining malformed lines."""
    return analysis.parse_projections(
        Feeds(spark, data_dir), new_scratch_path(spark, "unreadable-projections")
    )


def player_week_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stats, snaps, tracking and opportunity in one row per player and week."""
    return analysis.refresh_week_facts(Feeds(spark, data_dir), Namespace.scratch(spark))


def pregame_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time player scoring as of each kickoff, excluding later corrections."""
    return analysis.refresh_pregame_form(
        Feeds(spark, data_dir), Namespace.scratch(spark)
    )


def league_auction_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price the player pool for each league using its own scoring, demand, premium and budget."""
    return analysis.refresh_league_prices(
        Feeds(spark, data_dir), Namespace.scratch(spark)
    )


def approx_distinct_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct receivers per season and team, with totals, from stored sketches."""
    return estimate_distinct_receivers(
        analysis.refresh_receiver_sketches(
            Feeds(spark, data_dir), Namespace.scratch(spark)
        )
    )


def _build_curated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return refresh.refresh_curated(
        Feeds(spark, data_dir), Namespace.scratch(spark), tables=[name]
    )[name]
