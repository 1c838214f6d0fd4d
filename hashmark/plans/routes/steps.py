"""Intermediate results of each route efficiency step, for tracing the lineage of a row or value."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.operators.relational import decimals_to_doubles, drop_null_keys
from hashmark.plans.identity.resolution import build_crosswalk, with_canonical_id
from hashmark.plans.routes import estimate
from hashmark.plans.routes.inputs import load_game_routes, load_yprr
from hashmark.plans.routes.queries import receiving_production, routes_run
from hashmark.settings import ROUTE_SEASONS
from hashmark.sources.feeds import Feeds


def filter_dropbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw play rows to dropbacks."""
    return estimate.select_dropback_plays(
        Feeds(spark, data_dir).plays(ROUTE_SEASONS), "play_id"
    )


def join_snaps_dropbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join receivers' snap shares to their team's weekly dropbacks."""
    feeds = Feeds(spark, data_dir)
    shares = estimate.select_receiver_snaps(feeds.snaps(ROUTE_SEASONS))
    return decimals_to_doubles(
        estimate.with_dropbacks(
            shares, estimate.count_weekly_dropbacks(feeds.plays(ROUTE_SEASONS))
        )
    )


def join_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the canonical id to snap shares and dropbacks, leaving it null for unmatched players."""
    return with_canonical_id(
        join_snaps_dropbacks(spark, data_dir),
        build_crosswalk(Feeds(spark, data_dir).registry()),
    )


def filter_non_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry rows that have both a snap-feed id and a canonical id."""
    registry = (
        Feeds(spark, data_dir).registry().select("gsis_id", "pfr_id", "display_name")
    )
    return drop_null_keys(registry, ["gsis_id", "pfr_id"])


def estimate_game_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unrounded routes for each snap row that matches the crosswalk."""
    return decimals_to_doubles(load_game_routes(Feeds(spark, data_dir)))


def filter_min_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return season route estimates that meet the minimum for publication."""
    return estimate.filter_by_min_routes(routes_run(spark, data_dir))


def join_routes_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the unfiltered season route estimates to each player's targets and yards."""
    return estimate.with_production(
        routes_run(spark, data_dir), receiving_production(spark, data_dir)
    )


def per_route_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yards and targets per route, including players below the route minimum."""
    return estimate.with_rates(join_routes_production(spark, data_dir))


def project_rename_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route efficiency table in its published schema, before sorting."""
    return load_yprr(Feeds(spark, data_dir))
