"""Player-level target shares, red zone usage, expected touchdowns and fantasy points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from hashmark.operators.joins import join_lookup, broadcast_if_small
from hashmark.operators.ranking import top_n_per_group
from hashmark.plans.selection import PLAY_KEY, current_plays, is_flag_set
from hashmark.scratch import materialize

RED_ZONE_YARDS = 20

# Hundredths of a point that each role earns on a play. Plays have no position data, so a catch is always half a point.
_POINT_HUNDREDTHS_BY_ROLE = {
    "passer": "if(caught, 4 * yards + if(scored, 400, 0), 0) - if(intercepted, 200, 0)",
    "receiver": "if(caught, 50 + 10 * yards + if(scored, 600, 0), 0)",
    "rusher": "10 * yards + if(scored, 600, 0)",
}


def get_top_targets(plays: DataFrame, n: int = 3) -> DataFrame:
    """Return each passer's ``n`` most targeted receivers per season, with their share of the passer's targets."""
    passer_key = ["season", "passer_player_id"]
    targets = current_plays(
        plays,
        *passer_key,
        "receiver_player_id",
        when(is_flag_set("complete_pass"), zeroifnull("yards_gained")).alias(
            "catch_yards"
        ),
        keep=expr("passer_player_id IS NOT NULL AND receiver_player_id IS NOT NULL"),
    )
    pair_stats = materialize(
        targets.groupBy(*passer_key, "receiver_player_id").agg(
            count("*").alias("targets"),
            count("catch_yards").alias("receptions"),
            zeroifnull(F.sum("catch_yards")).alias("yards"),
        )
    )
    top_pairs = top_n_per_group(
        pair_stats,
        passer_key,
        [desc("targets"), desc("yards"), "receiver_player_id"],
        n,
    )
    passer_totals = pair_stats.groupBy(*passer_key).agg(
        F.sum("targets").alias("thrown")
    )
    return top_pairs.join(passer_totals, passer_key).selectExpr(
        *passer_key,
        "place",
        "receiver_player_id",
        "targets",
        "receptions",
        "yards",
        "targets / thrown AS share",
    )


def compute_red_zone_usage(plays: DataFrame) -> DataFrame:
    """Compute each player's red zone targets, carries, touchdowns and share of team opportunities."""
    team_key = ["season", "posteam"]
    in_red_zone = isnotnull("posteam") & col("yardline_100").between(1, RED_ZONE_YARDS)
    usage = materialize(
        _select_opportunities(plays, "posteam", in_red_zone)
        .groupBy(*team_key, "player_id")
        .agg(
            expr("count_if(is_target) AS targets"),
            expr("count_if(NOT is_target) AS carries"),
            expr("count_if(scored) AS touchdowns"),
        )
    )
    totals = usage.groupBy(*team_key).agg(expr("sum(targets + carries) AS chances"))
    return join_lookup(usage, totals, team_key).selectExpr(
        "* EXCEPT (chances)", "(targets + carries) / chances AS share"
    )


def expected_touchdowns(plays: DataFrame) -> DataFrame:
    """Compute each player's actual and expected touchdowns, using average rates by opportunity type and yard line."""
    situation_key = ["is_target", "yardline_100"]
    usage = materialize(
        _select_opportunities(plays, "yardline_100", isnotnull("yardline_100"))
        .groupBy("season", "player_id", *situation_key)
        .agg(count("*").alias("tries"), count_if("scored").alias("scores"))
    )
    touchdown_rates = usage.groupBy(*situation_key).agg(
        expr("sum(scores) / sum(tries) AS worth")
    )
    return (
        join_lookup(usage, broadcast_if_small(touchdown_rates), situation_key)
        .groupBy("season", "player_id")
        .agg(
            F.sum("tries").alias("chances"),
            F.sum("scores").alias("touchdowns"),
            expr("sum(tries * worth) AS expected_touchdowns"),
        )
    )


def score_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Return each play's players, their points in hundredths and any extra ``columns``, without deduplicating."""
    outcomes = plays.withColumns(
        {
            "yards": zeroifnull("yards_gained").cast("long"),
            "caught": is_flag_set("complete_pass"),
            "scored": is_flag_set("touchdown"),
            "intercepted": is_flag_set("interception"),
        }
    )
    return outcomes.selectExpr(
        *PLAY_KEY,
        "loaded_at",
        *columns,
        *(f"{role}_player_id" for role in _POINT_HUNDREDTHS_BY_ROLE),
        *(
            f"{points_expr} AS {role}_hundredths"
            for role, points_expr in _POINT_HUNDREDTHS_BY_ROLE.items()
        ),
    )


def aggregate_game_points(scored_plays: DataFrame) -> DataFrame:
    """Aggregate involvements and exact points per player and game from each play's latest :func:`score_plays` row."""
    stack_args = ", ".join(
        f"{role}_player_id, {role}_hundredths" for role in _POINT_HUNDREDTHS_BY_ROLE
    )
    return (
        current_plays(scored_plays)
        .selectExpr(
            "game_id",
            f"stack({len(_POINT_HUNDREDTHS_BY_ROLE)}, {stack_args}) AS (player_id, hundredths)",
        )
        .where("player_id IS NOT NULL")
        .groupBy("game_id", "player_id")
        .agg(count("*").alias("involvements"), expr("sum(hundredths) / 100 AS points"))
    )


def _select_opportunities(
    plays: DataFrame, extra_col: str, condition: Column
) -> DataFrame:
    """Select targets and carries with their player id. A play with both a receiver and a rusher counts as a target."""
    player_id = coalesce("receiver_player_id", "rusher_player_id")
    return current_plays(
        plays,
        "season",
        extra_col,
        player_id.alias("player_id"),
        isnotnull("receiver_player_id").alias("is_target"),
        is_flag_set("touchdown").alias("scored"),
        keep=condition & player_id.isNotNull(),
    )
