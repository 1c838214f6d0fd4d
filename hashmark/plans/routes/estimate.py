"""Estimate yards per route run (YPRR) without charted routes.

No feed records routes run, so a game's routes are estimated as the player's share of offensive snaps times
the team's dropbacks. This treats every dropback on the field as a route, which overcounts for tight ends and
backs who stay in to block. Compare players within a position, and treat absolute values as approximate.

Plays are by far the largest input, so they are pre-aggregated to counts per team and week before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    try_divide,
    zeroifnull,
)

from hashmark.functions.numbers import to_exact_decimal, round_scaled
from hashmark.operators.joins import join_lookup
from hashmark.operators.relational import conform_to_schema
from hashmark.plans.identity.resolution import with_canonical_id
from hashmark.plans.selection import is_dropback, filter_by_position
from hashmark.settings import MIN_ROUTES, ROUTE_POSITIONS

TEAM_WEEK_KEY = ["season", "week", "team"]
STINT_KEY = ["season", "gsis_id", "player", "position", "team"]

YPRR_COLUMNS = {
    "season": "int",
    "gsis_id": "string",
    "player": "string",
    "position": "string",
    "team": "string",
    "games": "bigint",
    "routes_est": "double",
    "targets": "bigint",
    "receiving_yards": "bigint",
    "yprr_est": "double",
    "target_rate_est": "double",
}

YPRR_DESCRIPTION = (
    "Yards and targets per route run. Routes are a snap-share estimate (share of offensive snaps times team "
    "dropbacks), not charted routes, and are too high for tight ends and backs who stay in to block. A player "
    "with several rows in a season carries the whole season's targets and yards on each."
)


def select_dropback_plays(plays: DataFrame, *columns: str) -> DataFrame:
    """Select each dropback's season, week, game, team and any extra ``columns``, without deduplicating."""
    return plays.where(is_dropback()).selectExpr(
        "season", "week", "game_id", "posteam AS team", *columns
    )


def count_game_dropbacks(plays: DataFrame) -> DataFrame:
    """Count dropbacks per team and game, without deduplicating plays."""
    by_team_game = select_dropback_plays(plays).groupBy(
        "season", "week", "game_id", "team"
    )
    return by_team_game.agg(count("*").alias("team_dropbacks"))


def count_weekly_dropbacks(plays: DataFrame) -> DataFrame:
    """Count dropbacks per team and week, across all of the team's games in that week."""
    return (
        select_dropback_plays(plays)
        .groupBy(*TEAM_WEEK_KEY)
        .agg(count("*").alias("team_dropbacks"))
    )


def select_receiver_snaps(snaps: DataFrame) -> DataFrame:
    """Select snap rows for route-running positions, with a decimal ``share`` that is 0 if missing or unconvertible."""
    share = coalesce(to_exact_decimal("offense_pct"), lit(0)).alias("share")
    receivers = filter_by_position(snaps, ROUTE_POSITIONS)
    return receivers.select(
        *TEAM_WEEK_KEY, "game_id", "pfr_player_id", "player", "position", share
    )


def with_dropbacks(shares: DataFrame, dropbacks: DataFrame) -> DataFrame:
    """Add the team's weekly dropbacks, dropping snap rows with no matching team-week in the play feed."""
    return join_lookup(shares, dropbacks, TEAM_WEEK_KEY, "inner")


def compute_game_routes(
    shares: DataFrame, dropbacks: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return snap rows that match the crosswalk, with ``gsis_id`` and unrounded ``routes``."""
    matched_snaps = with_canonical_id(
        with_dropbacks(shares, dropbacks), crosswalk, "inner"
    )
    return matched_snaps.withColumn("routes", expr("share * team_dropbacks"))


def aggregate_season_routes(game_routes: DataFrame) -> DataFrame:
    """Return rounded route totals and distinct game counts per season, player id, name, position and team."""
    per_game = game_routes.groupBy(*STINT_KEY, "game_id").agg(
        F.sum("routes").alias("routes")
    )
    return per_game.groupBy(*STINT_KEY).agg(
        bround(F.sum("routes")).cast("double").alias("routes_est"),
        count("*").alias("games"),
    )


def aggregate_season_production(weekly_stats: DataFrame) -> DataFrame:
    """Sum targets and receiving yards per season and player, without deduplicating stat lines."""
    return weekly_stats.groupBy("season", col("player_id").alias("gsis_id")).agg(
        *(
            zeroifnull(F.sum(stat)).alias(stat)
            for stat in ("targets", "receiving_yards")
        )
    )


def with_production(routes: DataFrame, production: DataFrame) -> DataFrame:
    """Add full-season totals to each of a player's rows, dropping players without stat lines."""
    return join_lookup(routes, production, ["season", "gsis_id"], "inner")


def filter_by_min_routes(
    routes: DataFrame, min_routes: float = MIN_ROUTES
) -> DataFrame:
    """Drop rows with too few routes for a reliable rate. The minimum applies to the rounded estimate."""
    return routes.where(col("routes_est") >= min_routes)


def with_rates(stints: DataFrame) -> DataFrame:
    """Add yards and targets per estimated route, to three decimals; null where there are no routes."""

    def per_route_rate(stat: str) -> Column:
        return round_scaled(try_divide(stat, "routes_est"), 3)

    return stints.withColumns(
        {
            "yprr_est": per_route_rate("receiving_yards"),
            "target_rate_est": per_route_rate("targets"),
        }
    )


def yprr(
    routes: DataFrame, production: DataFrame, min_routes: float = MIN_ROUTES
) -> DataFrame:
    """Build the unsorted route efficiency table."""
    return conform_to_schema(
        with_rates(
            with_production(filter_by_min_routes(routes, min_routes), production)
        ),
        YPRR_COLUMNS,
    )


def sort_by_season_and_yprr(yprr_table: DataFrame) -> DataFrame:
    """Sort by season, then YPRR, both descending."""
    return yprr_table.orderBy(
        desc("season"), desc("yprr_est"), "gsis_id", "team", "position", "player"
    )
