"""Point-in-time player scoring as of each kickoff, so that later corrections don't leak into backtests.

Only the latest version of a stat line before each of the player's kickoffs is needed. The rest are deduplicated
in an aggregation, so per-player arrays are bounded by the schedule, however often a line is restated.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lead,
    sort_array,
    struct,
    when,
)

from hashmark.operators.joins import join_lookup
from hashmark.operators.relational import drop_null_keys
from hashmark.operators.versions import get_latest_versions
from hashmark.plans.selection import STAT_LINE_KEY, has_position
from hashmark.plans.weekly.points import score_latest_lines, with_points_in_tenths
from hashmark.scratch import materialize
from hashmark.settings import DEFAULT_LEAGUE, League

_LINES_AS_OF_KICKOFF = """filter(nvl(versions, array()), line ->
    line.loaded_at < kickoff AND nvl(line.replaced_at >= kickoff, true)
    AND (line.season < season OR line.season = season AND line.week < week))"""


def pregame_form(
    weekly_stats: DataFrame,
    plays: DataFrame,
    league: League = DEFAULT_LEAGUE,
    recent_weeks: int = 4,
) -> DataFrame:
    """Return each current stat line's points with the player's scoring history as known just before ``kickoff``.

    A team's kickoff is the time of its earliest play that week. If it is missing, the history is empty.
    """
    lines = join_lookup(
        score_latest_lines(weekly_stats, league=league),
        _get_kickoff_times(plays),
        ["season", "week", "team"],
    )
    weeks = collect_list(struct("season", "week", "team", "tenths", "kickoff")).alias(
        "weeks"
    )
    careers = materialize(lines.groupBy("player_id").agg(weeks))

    def sum_tenths_sql(array_col: str) -> str:
        return f"aggregate({array_col}, 0L, (sum, line) -> sum + line.tenths)"

    return (
        careers.join(_versions(weekly_stats, careers, league), "player_id", "left")
        .select("player_id", "versions", inline("weeks"))
        .withColumn("known", expr(_LINES_AS_OF_KICKOFF))
        .withColumn("this_season", expr("filter(known, line -> line.season = season)"))
        .withColumn("recent", F.slice("known", 1, recent_weeks))
        .selectExpr(
            *STAT_LINE_KEY,
            "team",
            "tenths / 10 AS league_points",
            "kickoff",
            "bigint(size(known)) AS career_weeks",
            "bigint(size(this_season)) AS season_weeks",
            f"{sum_tenths_sql('this_season')} / 10 AS season_points",
            f"try_divide({sum_tenths_sql('recent')}, 10 * size(recent)) AS recent_points",
        )
    )


def _get_kickoff_times(plays: DataFrame) -> DataFrame:
    team_plays = plays.selectExpr(
        "season", "week", "play_time", "stack(2, posteam, defteam) AS team"
    )
    return team_plays.groupBy("season", "week", "team").agg(
        F.min("play_time").alias("kickoff")
    )


def _versions(weekly_stats: DataFrame, careers: DataFrame, league: League) -> DataFrame:
    """Collect each player's stat line versions with their validity intervals, most recent week first."""
    # A version outside the league's positions has null points, but still supersedes the previous version.
    scored = with_points_in_tenths(
        drop_null_keys(weekly_stats, STAT_LINE_KEY), league
    ).select(
        *STAT_LINE_KEY,
        "loaded_at",
        when(has_position(league.positions), col("tenths")).alias("tenths"),
    )
    joined = join_lookup(
        scored,
        careers.selectExpr("player_id", "weeks.kickoff AS kickoffs"),
        ["player_id"],
        "inner",
    )
    joined = joined.withColumn(
        "kickoffs", expr("size(filter(kickoffs, kickoff -> kickoff <= loaded_at))")
    )
    replaced_at = lead("loaded_at").over(
        Window.partitionBy(*STAT_LINE_KEY).orderBy("loaded_at")
    )
    version = struct("season", "week", "loaded_at", "replaced_at", "tenths")
    return (
        get_latest_versions(joined, [*STAT_LINE_KEY, "kickoffs"])
        .withColumn("replaced_at", replaced_at)
        .where("tenths IS NOT NULL")
        .groupBy("player_id")
        .agg(sort_array(collect_list(version), asc=False).alias("versions"))
    )
