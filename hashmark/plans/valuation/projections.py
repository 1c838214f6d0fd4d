"""Parse the projection service's raw stat lines and convert them to league points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode

from hashmark.functions.numbers import round_to_tenth
from hashmark.functions.scoring import STAT_WEIGHTS, league_points
from hashmark.functions.stat_lines import is_forecast, parse_stat_line
from hashmark.plans.identity.resolution import select_directory_players
from hashmark.settings import DEFAULT_LEAGUE, League

PROJECTION_KEY = ["sleeper_id", "season", "season_type"]


def with_stat_map(projections: DataFrame) -> DataFrame:
    """Parse the ``stats`` JSON into ``stat_map``, which is null if parsing fails."""
    return projections.withColumn("stat_map", parse_stat_line("stats"))


def explode_stats(parsed: DataFrame) -> DataFrame:
    """Explode each stat line into one row per stat, including stats that the scoring rules don't use."""
    return parsed.select(*PROJECTION_KEY, explode("stat_map").alias("stat", "value"))


def find_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rows whose ``stats`` value is missing, truncated or not a JSON object."""
    return parsed.where("stat_map IS NULL").drop("stat_map")


def extract_forecasts(projections: DataFrame) -> DataFrame:
    """Return non-placeholder forecasts with one column per scored stat, defaulting missing values to 0.

    The raw JSON is dropped here so that downstream joins never shuffle it.
    """
    forecasts = with_stat_map(projections).where(is_forecast("stat_map"))
    stat_exprs = (
        f"zeroifnull(try_element_at(stat_map, '{stat}')) AS {stat}"
        for stat in STAT_WEIGHTS
    )
    return forecasts.selectExpr("sleeper_id", "season", *stat_exprs)


def join_player_details(
    stat_lines: DataFrame, directory: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Inner join forecasts to the player directory, keeping only players at the league's positions."""
    return stat_lines.join(
        select_directory_players(directory, league.positions), "sleeper_id"
    )


def with_points(stat_lines: DataFrame, points: Column) -> DataFrame:
    """Replace the stat columns with ``proj_pts``: ``points`` rounded to one decimal place."""
    scored = stat_lines.withColumn("proj_pts", points).drop(*STAT_WEIGHTS)
    return scored.withColumn("proj_pts", round_to_tenth(col("proj_pts")))


def filter_positive_scores(scored: DataFrame) -> DataFrame:
    """Keep rows with positive ``proj_pts``. NaN is excluded explicitly because Spark treats it as greater than 0."""
    return scored.where("nanvl(proj_pts, 0) > 0")


def score_forecasts(
    stat_lines: DataFrame, directory: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Add directory details and ``proj_pts`` to the output of :func:`extract_forecasts`, keeping positive scores."""
    return filter_positive_scores(
        with_points(
            join_player_details(stat_lines, directory, league), league_points(league)
        )
    )
