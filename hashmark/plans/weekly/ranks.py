"""Weekly rankings based on the provider's PPR score."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    struct,
    when,
)

from hashmark.functions.numbers import nan_to_null
from hashmark.functions.scoring import map_lookup
from hashmark.operators.ranking import with_rank
from hashmark.operators.relational import drop_null_keys
from hashmark.plans.selection import STAT_LINE_KEY, current_lines, has_position
from hashmark.scratch import materialize
from hashmark.settings import DEMAND

SCORE_COLUMN = "fantasy_points_ppr"
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

_WEEK_POSITION_KEY = ["season", "week", "position"]


def _is_rankable() -> Column:
    return has_position() & nan_to_null(SCORE_COLUMN).isNotNull()


def rank_latest_lines(weekly_stats: DataFrame) -> DataFrame:
    """Rank the latest scored skill-position stat lines per week and position, adding ``rank`` and ``peers``."""
    latest_df = current_lines(
        weekly_stats, "position", SCORE_COLUMN, keep=_is_rankable()
    )
    return with_rank(latest_df, _WEEK_POSITION_KEY, SCORE_COLUMN)


def leaders(weekly_stats: DataFrame, demand: Mapping[str, int] = DEMAND) -> DataFrame:
    """Return the top N stat lines per week and position, including ties. ``demand`` sets N for each position."""
    leaders_df = rank_latest_lines(weekly_stats).where(
        col("rank") <= map_lookup(demand, "position", "int")
    )
    return leaders_df.select(*STAT_LINE_KEY, "position", SCORE_COLUMN, "rank")


def find_top_finish_streaks(weekly_stats: DataFrame, min_weeks: int = 2) -> DataFrame:
    """Find streaks of consecutive weeks in which a player ranked in the top quartile of their position."""
    top_finishes_df = rank_latest_lines(weekly_stats).where("4 * rank <= peers")
    # Gaps and islands: week minus row number is constant across consecutive weeks, so it identifies the streak.
    streak_id = col("week") - row_number().over(
        Window.partitionBy("player_id", "season").orderBy("week")
    )
    return (
        top_finishes_df.withColumn("run", streak_id)
        .groupBy("player_id", "season", "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").alias("weeks"),
            F.min("rank").alias("best_rank"),
        )
        .where(col("weeks") >= min_weeks)
        .drop("run")
    )


def find_correction_changes(weekly_stats: DataFrame) -> DataFrame:
    """Find player-weeks whose score or rank differs between first publication and the latest corrections."""
    line = struct(
        nan_to_null(SCORE_COLUMN).alias("points"),
        when(has_position(), col("position")).alias("position"),
    )
    first_and_latest_df = (
        drop_null_keys(weekly_stats, STAT_LINE_KEY)
        .groupBy(*STAT_LINE_KEY)
        .agg(
            min_by(line, "loaded_at").alias("first"),
            max_by(line, "loaded_at").alias("latest"),
        )
    )
    versions_df = first_and_latest_df.unpivot(
        STAT_LINE_KEY, ["first", "latest"], "version", "line"
    ).selectExpr(
        *STAT_LINE_KEY,
        "version",
        "line.*",
        "if(line.position IS NULL, NULL, line.points) AS ranked_points",
    )
    ranked_df = with_rank(
        materialize(versions_df), ["version", *_WEEK_POSITION_KEY], "ranked_points"
    )
    pivot_exprs = [
        expr(
            f"max({metric}) FILTER (WHERE version = '{version}') AS {version}_{metric}"
        )
        for version in ("first", "latest")
        for metric in ("points", "rank")
    ]
    comparison_df = ranked_df.groupBy(*STAT_LINE_KEY).agg(*pivot_exprs)
    return comparison_df.where(
        "NOT (first_points <=> latest_points AND first_rank <=> latest_rank)"
    )


def estimate_score_quantiles(
    weekly_stats: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Estimate score quantiles per season and position with mergeable sketches, including superseded stat lines."""
    quantiles = percentile_approx(
        SCORE_COLUMN, list(QUANTILES.values()), round(1 / relative_error)
    )
    grouped = weekly_stats.where(_is_rankable()).groupBy("season", "position")
    return grouped.agg(
        count("*").alias("lines"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )
