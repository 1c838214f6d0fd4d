"""Intermediate results of each id resolution step, for tracing how an entry was resolved."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.functions.names import match_key
from hashmark.plans.identity import resolution
from hashmark.sources.feeds import Feeds


def compose_full_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return skill-position directory entries with their full names."""
    return resolution.select_directory_players(Feeds(spark, data_dir).directory())


def normalize_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's normalized join key for the registry lookup."""
    return compose_full_names(spark, data_dir).select(
        "sleeper_id", "name", match_key("name").alias("match_key")
    )


def join_name_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its original id and the id matched by name and position."""
    return resolution.with_name_match(
        compose_full_names(spark, data_dir), Feeds(spark, data_dir).registry()
    )


def join_name_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its original id, matched id and manual override."""
    return resolution.with_override(join_name_position(spark, data_dir))


def coalesce_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry with its resolved id and candidate ids."""
    return resolution.coalesce_ids(join_name_overrides(spark, data_dir))
