"""Train the models on a directory of feeds. Artifacts are written to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.models import (
    age_curve,
    blocking,
    name_matching,
    next_season,
    opportunity,
    plays,
    profiles,
)
from hashmark.plans.routes.inputs import load_player_weeks
from hashmark.plans.routes.weekly import aggregate_player_seasons
from hashmark.plans.weekly.points import aggregate_regular_seasons
from hashmark.plans.weekly.usage import aggregate_tracking_seasons
from hashmark.scratch import new_scratch_path
from hashmark.sources.catalog import Namespace
from hashmark.sources.feeds import Feeds


def dropback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the dropback probability of each pass or run in the current season."""
    return plays.predict_dropbacks(
        Feeds(spark, data_dir).plays(), new_scratch_path(spark, "dropback-model")
    ).rows


def catch_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the catch probability of each target in the current season."""
    return plays.predict_catches(
        Feeds(spark, data_dir).plays(), new_scratch_path(spark, "catch-model")
    ).rows


def dropbacks_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each offense's dropback rate over expected this season, given down, distance, score and clock."""
    return plays.compute_over_expected(
        dropback_model(spark, data_dir).where("posteam IS NOT NULL"),
        "posteam",
        "dropback",
    )


def catches_over_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each receiver's actual and expected catches in the current season."""
    return plays.compute_over_expected(
        catch_model(spark, data_dir), "receiver_player_id", "caught"
    )


def opportunity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of expected points from throws, targets and carries per player and game."""
    namespace = Namespace.scratch(spark)
    model_path = new_scratch_path(spark, "opportunity-model")
    predictions = opportunity.predict_opportunity(
        Feeds(spark, data_dir).plays(), model_path
    )
    namespace.replace("expected_points", predictions.rows)
    return namespace.read("expected_points")


def next_season_points_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this season's points per week as predicted from prior seasons, with baseline and actual values."""
    feeds = Feeds(spark, data_dir)
    model_path = new_scratch_path(spark, "next-season-model")
    return next_season.predict_next_season(
        feeds.weekly_stats(), feeds.registry(), model_path
    ).rows


def learned_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each directory entry's registry ID, handling typos, accents and duplicate names."""
    feeds = Feeds(spark, data_dir)
    model_path = new_scratch_path(spark, "name-model")
    return name_matching.link_entries(
        feeds.directory(), feeds.registry(), model_path
    ).rows


def similar_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar earlier seasons for each current receiver."""
    return profiles.find_comparables(Feeds(spark, data_dir).weekly_stats())


def usage_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player-seasons into six usage archetypes and write the cluster means to a table."""
    assignments = profiles.assign_archetypes(Feeds(spark, data_dir).weekly_stats())
    Namespace.scratch(spark).replace(
        "archetype_means", profiles.archetype_means(assignments)
    )
    return assignments


def fit_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit age multipliers per position from how long players sustain their scoring."""
    feeds = Feeds(spark, data_dir)
    return age_curve.fit_age_curve(
        aggregate_regular_seasons(feeds.weekly_stats()), feeds.registry()
    )


def blocking_adjusted_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute routes and efficiency per player-season, excluding estimated pass-blocking snaps."""
    feeds = Feeds(spark, data_dir)
    tracking = aggregate_tracking_seasons(feeds.tracking("receiving"))
    return blocking.adjust_for_blocking(
        aggregate_player_seasons(load_player_weeks(feeds)),
        tracking,
        feeds.charted_routes(),
    )
