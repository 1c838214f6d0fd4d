"""Player usage metrics from the weekly, snap, tracking and opportunity feeds.

Each feed is first reduced to one row per player and week. This bounds each player's window partition by the
number of weeks, regardless of duplicates in the feed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from hashmark.functions.numbers import to_exact_decimal, nan_to_null
from hashmark.operators.ranking import with_rank
from hashmark.operators.relational import decimals_to_doubles, drop_null_keys
from hashmark.plans.identity.resolution import with_canonical_id
from hashmark.plans.selection import (
    STAT_LINE_KEY,
    current_lines,
    has_position,
    filter_by_position,
)

TRACKING_MEASURES = ("avg_cushion", "avg_separation", "avg_intended_air_yards")

_SNAP_WEEK_KEY = ["pfr_player_id", "season", "week"]


def compute_target_shares(weekly_stats: DataFrame) -> DataFrame:
    """Compute each targeted player's weekly share of team targets and air yards, and their team rank by targets."""
    stat_columns = [
        zeroifnull(name).alias(name) for name in ("targets", "receiving_air_yards")
    ]
    latest_df = current_lines(
        weekly_stats, "team", *stat_columns, keep=isnotnull("team")
    )
    team_totals = {"team_targets": "targets", "team_air_yards": "receiving_air_yards"}
    ranked_df = with_rank(latest_df, ["season", "week", "team"], "targets", team_totals)
    return ranked_df.where("targets > 0").selectExpr(
        *STAT_LINE_KEY,
        "team",
        "targets",
        "team_targets",
        "if(team_targets > 0, targets / team_targets, NULL) AS target_share",
        "if(team_air_yards > 0, receiving_air_yards / team_air_yards, NULL) AS air_yards_share",
        "rank AS team_rank",
    )


def compute_snap_share_trend(snaps: DataFrame, lookback: int = 3) -> DataFrame:
    """Compare weekly snap share with the rolling average of the player's previous appearances that season."""
    valid_df = drop_null_keys(filter_by_position(snaps), _SNAP_WEEK_KEY).where(
        "offense_pct BETWEEN 0 AND 1"
    )
    weekly_df = valid_df.groupBy(*_SNAP_WEEK_KEY).agg(
        F.max("offense_pct").alias("snap_share")
    )
    season_window = Window.partitionBy("pfr_player_id", "season").orderBy("week")
    lookback_window = season_window.rowsBetween(-lookback, -1)
    prior_max_share = F.max("snap_share").over(
        season_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return weekly_df.withColumns(
        {
            "prior_weeks": count("*").over(lookback_window),
            "prior_share": avg("snap_share").over(lookback_window),
            "season_high": coalesce(col("snap_share") > prior_max_share, lit(False)),
        }
    )


def build_team_stints(snaps: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for a team into numbered stints. Rejoining starts a new stint."""
    weekly_df = (
        drop_null_keys(snaps, [*_SNAP_WEEK_KEY, "team"])
        .groupBy(*_SNAP_WEEK_KEY)
        .agg(F.min("team").alias("team"))
    )
    career_window = Window.partitionBy("pfr_player_id").orderBy("season", "week")
    team_changed = ~col("team").eqNullSafe(lag("team").over(career_window))
    season_week = struct("season", "week")
    stints_df = (
        weekly_df.withColumn("moved", team_changed)
        .withColumn("stint", count_if("moved").over(career_window).cast("int"))
        .groupBy("pfr_player_id", "stint", "team")
        .agg(
            F.min(season_week).alias("first"),
            F.max(season_week).alias("last"),
            count("*").alias("weeks"),
        )
    )
    return stints_df.selectExpr(
        "pfr_player_id",
        "stint",
        "team",
        *(
            f"{bound}.{field} AS {bound}_{field}"
            for bound in ("first", "last")
            for field in ("season", "week")
        ),
        "weeks",
        "lead(team) OVER (PARTITION BY pfr_player_id ORDER BY stint) AS next_team",
    )


def aggregate_tracking_seasons(tracking_receiving: DataFrame) -> DataFrame:
    """Compute target-weighted season averages of weekly tracking metrics, excluding the provider's week 0 totals."""

    def weighted_mean(metric: str) -> Column:
        value = nan_to_null(metric)
        weight = when(value.isNotNull(), col("targets"))
        return (F.sum(value * weight) / F.sum(weight)).alias(metric)

    weekly_df = tracking_receiving.where(
        "player_gsis_id IS NOT NULL AND week >= 1 AND targets > 0"
    ).distinct()
    return weekly_df.groupBy("player_gsis_id", "season").agg(
        count_distinct("week").alias("weeks"),
        F.sum("targets").alias("targets"),
        *map(weighted_mean, TRACKING_MEASURES),
    )


def points_over_expected(weekly_stats: DataFrame, opportunity: DataFrame) -> DataFrame:
    """Compute actual minus expected points per player and season, using only weeks that have both values."""
    points = to_exact_decimal("fantasy_points_ppr")
    actual_df = current_lines(
        weekly_stats, points.alias("actual"), keep=points.isNotNull()
    )
    expected_df = (
        drop_null_keys(opportunity, STAT_LINE_KEY)
        .distinct()
        .groupBy(*STAT_LINE_KEY)
        .agg(F.sum(to_exact_decimal("total_fantasy_points_exp")).alias("expected"))
        .where("expected IS NOT NULL")
    )
    totals_df = (
        actual_df.join(expected_df, STAT_LINE_KEY)
        .groupBy("player_id", "season")
        .agg(
            count("*").alias("weeks"),
            F.sum("actual").alias("actual_points"),
            F.sum("expected").alias("expected_points"),
        )
    )
    return decimals_to_doubles(
        totals_df.withColumn(
            "points_over_expected", expr("actual_points - expected_points")
        )
    )


def week_facts(
    weekly_stats: DataFrame,
    snaps: DataFrame,
    tracking_receiving: DataFrame,
    opportunity: DataFrame,
    crosswalk: DataFrame,
) -> DataFrame:
    """Enrich the latest skill-position stat lines with snap share, separation and expected points.

    Every feed is aggregated by the stat line key, so the joins reuse that partitioning and cannot fan out.
    """
    score = nan_to_null("fantasy_points_ppr").alias("fantasy_points_ppr")
    facts_df = current_lines(
        weekly_stats, "position", "team", "targets", score, keep=has_position()
    )
    metric_sources = (
        (
            with_canonical_id(snaps, crosswalk, "inner"),
            "gsis_id",
            "offense_pct",
            "offense_pct",
        ),
        (tracking_receiving, "player_gsis_id", "avg_separation", "avg_separation"),
        (opportunity, "player_id", "total_fantasy_points_exp", "expected_points"),
    )
    for source_df, id_column, metric, alias in metric_sources:
        grouped = source_df.groupBy(col(id_column).alias("player_id"), "season", "week")
        facts_df = facts_df.join(
            grouped.agg(F.max(nan_to_null(metric)).alias(alias)), STAT_LINE_KEY, "left"
        )
    return facts_df
