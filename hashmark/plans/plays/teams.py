"""Team passing metrics: dropback rates, efficiency and opponent-adjusted ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.relational import drop_null_keys
from hashmark.operators.ridge import fit_two_way_effects
from hashmark.operators.sequences import with_row_number, with_trailing_sum
from hashmark.plans.selection import (
    PLAY_KEY,
    current_plays,
    is_dropback,
    is_pass_or_run,
)
from hashmark.scratch import materialize, temporary_tables
from hashmark.session import session_settings

# A sketch retains 2^14 hashes: it is exact up to that many receivers, with about 0.8% relative error above that.
SKETCH_SIZE_LOG2 = 14

_MICROSECOND_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def dropback_trend(plays: DataFrame, lookback: int = 100) -> DataFrame:
    """Compute the offense's trailing dropback rate before each pass or run, across games and seasons."""
    condition = is_pass_or_run() & expr("posteam IS NOT NULL AND play_time IS NOT NULL")
    dropback = is_dropback().cast("int").alias("dropback")
    latest_plays = current_plays(
        plays, "posteam", "play_time", dropback, keep=condition, by_game=True
    )
    # Row numbering scans its input twice, to find and apply range boundaries. Stage it so deduplication runs once.
    with temporary_tables(plays.sparkSession) as stage, session_settings(
        plays.sparkSession, _MICROSECOND_TIMESTAMP_CONF
    ):
        numbered = with_row_number(
            stage(latest_plays), ["posteam"], ["play_time", *PLAY_KEY], "play_number"
        )
    return with_trailing_sum(
        numbered, ["posteam"], "play_number", "dropback", lookback, "dropbacks"
    ).selectExpr(
        *PLAY_KEY,
        "posteam",
        "play_number",
        f"try_divide(dropbacks, least(play_number - 1, {lookback})) AS prior_dropback_rate",
    )


def dropback_splits(plays: DataFrame) -> DataFrame:
    """Aggregate passing volume and efficiency by season, team and down, with all subtotals.

    Plays are partitioned by game, so partial aggregation reduces the cube to one row per game and subtotal
    before the shuffle.
    """
    dimensions = ["season", "posteam", "down"]
    condition = is_pass_or_run() & expr("posteam IS NOT NULL AND down IS NOT NULL")
    yards = when(is_dropback(), col("yards_gained")).alias("yards")
    latest_plays = current_plays(
        plays,
        *dimensions,
        is_dropback().alias("dropback"),
        yards,
        keep=condition,
        by_game=True,
    )
    return latest_plays.cube(*dimensions).agg(
        expr("count(*) AS plays"),
        expr("count(DISTINCT game_id) AS games"),
        expr("count_if(dropback) AS dropbacks"),
        expr("count_if(dropback) / count(*) AS dropback_rate"),
        expr("try_divide(sum(yards), count(yards)) AS yards_per_dropback"),
    )


def opponent_adjusted_passing(plays: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Estimate yards per dropback gained by each offense and allowed by each defense against an average opponent.

    Ratings are the season's mean plus ridge-regression effects. The penalty acts like that many extra
    dropbacks of average quality, so a team with few plays stays near the mean.
    """
    condition = is_dropback() & expr(
        "posteam IS NOT NULL AND defteam IS NOT NULL AND yards_gained IS NOT NULL"
    )
    matchups = materialize(
        current_plays(
            plays, "season", "posteam", "defteam", "yards_gained", keep=condition
        )
        .groupBy("season", col("posteam").alias("left"), col("defteam").alias("right"))
        .agg(count("*").alias("n"), F.sum("yards_gained").alias("yards"))
    )
    season_means = broadcast_summary(
        matchups.groupBy("season").agg(expr("sum(yards) / sum(n) AS mean"))
    )
    centered = join_lookup(matchups, season_means, ["season"]).withColumn(
        "total", expr("yards - n * mean")
    )
    pivot_exprs = [
        expr(f"sum(if(side = '{side}', {metric}, 0)) AS {side}_{metric}")
        for side in ("left", "right")
        for metric in ("n", "effect")
    ]
    team_effects = (
        fit_two_way_effects(centered, "season", penalty)
        .groupBy("season", "key")
        .agg(*pivot_exprs)
    )
    return join_lookup(team_effects, season_means, ["season"]).selectExpr(
        "season",
        "key AS team",
        "left_n AS dropbacks",
        "right_n AS dropbacks_faced",
        "mean + left_effect AS offense_rating",
        "mean + right_effect AS defense_rating",
    )


def receiver_sketches(plays: DataFrame) -> DataFrame:
    """Count raw target rows and build a mergeable sketch of distinct receivers per season and team.

    Theta sketches depend only on the set of receivers, so duplicates and row order don't affect the estimate.
    """
    targets = drop_null_keys(plays, ["posteam", "receiver_player_id"])
    sketch = theta_sketch_agg(xxhash64("receiver_player_id"), SKETCH_SIZE_LOG2)
    return targets.groupBy("season", "posteam").agg(
        count("*").alias("target_rows"), sketch.alias("sketch")
    )


def estimate_distinct_receivers(sketches: DataFrame) -> DataFrame:
    """Merge :func:`receiver_sketches` to estimate distinct receivers per season and team, with all subtotals."""
    receivers = theta_sketch_estimate(
        theta_union_agg("sketch", SKETCH_SIZE_LOG2)
    ).alias("receivers")
    return sketches.cube("season", "posteam").agg(
        F.sum("target_rows").alias("target_rows"), receivers
    )
