"""Validate the inputs to the route estimate and reconcile feeds against each other."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from hashmark.functions.numbers import is_finite, nan_to_null
from hashmark.operators.joins import join_lookup
from hashmark.operators.relational import (
    drop_null_keys,
    quoted,
    repeat_rows,
    union_by_name,
)
from hashmark.plans.identity.resolution import with_canonical_id
from hashmark.plans.routes.estimate import TEAM_WEEK_KEY, count_game_dropbacks
from hashmark.plans.selection import (
    STAT_LINE_KEY,
    current_lines,
    current_plays,
    is_flag_set,
    filter_by_position,
)
from hashmark.scratch import materialize
from hashmark.settings import ROUTE_POSITIONS


class ValidationResult(NamedTuple):
    """Accepted and rejected rows, which together equal the input. Rejected rows have a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def validate_snaps(snaps: DataFrame) -> ValidationResult:
    """Reject snap rows with an incomplete key or a missing or invalid share, and extra copies of duplicate rows."""
    missing_key = " OR ".join(
        f"nvl({key}, '') = ''" for key in ("game_id", "team", "pfr_player_id")
    )
    rejection_reason = (
        when(expr(f"week IS NULL OR {missing_key}"), "missing_key")
        .when(nan_to_null("offense_pct").isNull(), "missing_share")
        .when(~col("offense_pct").between(0, 1), "share_out_of_range")
    )
    invalid_rows = snaps.withColumn("reason", rejection_reason).where(
        "reason IS NOT NULL"
    )
    valid_groups = snaps.where(rejection_reason.isNull()).groupBy(
        *map(quoted, snaps.columns)
    )
    deduplicated = materialize(valid_groups.agg(expr("count(*) - 1 AS _repeats")))
    duplicates = repeat_rows(deduplicated, "_repeats").withColumn(
        "reason", lit("repeated")
    )
    return ValidationResult(
        deduplicated.drop("_repeats"), invalid_rows.unionByName(duplicates)
    )


def count_route_join_outcomes(
    plays: DataFrame, snaps: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count the receiver snap rows that the route estimate uses, drops or overcounts, per season and team."""
    game_counts = (
        count_game_dropbacks(plays)
        .groupBy(*TEAM_WEEK_KEY)
        .agg(count("*").alias("games"))
    )
    joined = with_canonical_id(
        join_lookup(
            filter_by_position(snaps, ROUTE_POSITIONS), game_counts, TEAM_WEEK_KEY
        ),
        crosswalk,
    )
    outcome = (
        when(isnull("games"), "no_dropbacks")
        .when(isnull("gsis_id"), "no_player_id")
        .when(isnull("offense_pct") | ~is_finite("offense_pct"), "no_share")
        .when(col("games") > 1, "several_games")
        .otherwise("clean")
    )
    return joined.groupBy("season", "team", outcome.alias("outcome")).agg(
        count("*").alias("snap_rows"), count_distinct("pfr_player_id").alias("players")
    )


def find_receiving_mismatches(plays: DataFrame, weekly_stats: DataFrame) -> DataFrame:
    """Find player-weeks whose targets or receiving yards differ between play-by-play and the weekly feed."""
    targets = current_plays(
        plays,
        col("receiver_player_id").alias("player_id"),
        "season",
        "week",
        when(is_flag_set("complete_pass"), col("yards_gained")).alias("yards"),
        keep=isnotnull("receiver_player_id"),
    )
    play_totals = targets.groupBy(*STAT_LINE_KEY).agg(
        count("*").alias("play_targets"), zeroifnull(F.sum("yards")).alias("play_yards")
    )
    stat_totals = current_lines(
        weekly_stats,
        zeroifnull("targets").alias("stat_targets"),
        zeroifnull("receiving_yards").alias("stat_yards"),
    )
    is_mismatch = " OR ".join(
        f"zeroifnull(play_{stat}) <> zeroifnull(stat_{stat})"
        for stat in ("targets", "yards")
    )
    status = (
        when(isnull("stat_targets"), "only_plays")
        .when(isnull("play_targets"), "only_stats")
        .otherwise("different")
    )
    return (
        play_totals.join(stat_totals, STAT_LINE_KEY, "full")
        .where(is_mismatch)
        .withColumn("status", status)
    )


def find_incomplete_games(
    plays: DataFrame, snaps: DataFrame, opportunity: DataFrame
) -> DataFrame:
    """Find games present in only some of the three feeds, with the row count from each feed."""
    feeds = {"play_rows": plays, "snap_rows": snaps, "opportunity_rows": opportunity}
    combined = union_by_name(
        df.select("season", "game_id", lit(1).alias(name)) for name, df in feeds.items()
    )
    by_game = combined.where("game_id IS NOT NULL").groupBy("season", "game_id")
    return by_game.agg(*(count(name).alias(name) for name in feeds)).where(
        least(*feeds) == 0
    )


def summarize_restatements(weekly_stats: DataFrame) -> DataFrame:
    """Count restated and rescored stat lines per season and week, with the longest restatement delay.

    The delay shows how long to wait for late-arriving corrections before treating a week as final.
    """
    score = nan_to_null("fantasy_points_ppr")
    stat_lines = (
        drop_null_keys(weekly_stats, STAT_LINE_KEY)
        .groupBy(*STAT_LINE_KEY)
        .agg(
            expr(
                "(unix_micros(max(loaded_at)) - unix_micros(min(loaded_at))) / 86400e6 AS days_open"
            ),
            min_by(score, "loaded_at")
            .eqNullSafe(max_by(score, "loaded_at"))
            .alias("kept_score"),
        )
    )
    return stat_lines.groupBy("season", "week").agg(
        expr("count(*) AS lines"),
        expr("count_if(days_open > 0) AS restated"),
        expr("count_if(NOT kept_score) AS rescored"),
        expr("max(days_open) AS days_until_final"),
    )
