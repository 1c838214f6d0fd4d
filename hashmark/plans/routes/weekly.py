"""Route efficiency metrics aggregated from weekly data.

Unlike the season table, these use only the latest version of each stat line and attribute it to its own week.
``routes`` stays an exact decimal throughout.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from hashmark.functions.numbers import exact_ratio
from hashmark.plans.selection import current_lines
from hashmark.settings import MIN_ROUTES

PLAYER_WEEK_KEY = ["gsis_id", "season", "week"]


def sum_aggregates() -> list[Column]:
    """Return aggregate expressions that sum weekly routes, targets and receiving yards."""
    return [
        F.sum(name).alias(name) for name in ("routes", "targets", "receiving_yards")
    ]


def per_route_rate(
    stat_col: str, routes_col: str = "routes", min_routes: float = MIN_ROUTES
) -> Column:
    """Return ``stat_col`` per route, or null when the route count is below ``min_routes``."""
    return when(
        col(routes_col) >= min_routes, exact_ratio(col(stat_col), col(routes_col))
    )


def player_weeks(games: DataFrame, weekly_stats: DataFrame) -> DataFrame:
    """Sum routes per player and week, and join targets and yards, defaulting to 0 if there is no stat line."""
    routes = games.groupBy(*PLAYER_WEEK_KEY).agg(
        F.min("team").alias("team"),
        F.min("position").alias("position"),
        F.sum("routes").alias("routes"),
    )
    stat_lines = current_lines(
        weekly_stats, "targets", "receiving_yards"
    ).withColumnRenamed("player_id", "gsis_id")
    return routes.join(stat_lines, PLAYER_WEEK_KEY, "left").fillna(
        0, ["targets", "receiving_yards"]
    )


def aggregate_player_seasons(
    weeks: DataFrame, min_routes: float = MIN_ROUTES
) -> DataFrame:
    """Compute totals and rates per player, position and season, keeping groups with at least ``min_routes``."""
    return _with_rates(
        weeks.groupBy("gsis_id", "position", "season").agg(*sum_aggregates()),
        min_routes,
    )


def aggregate_by_team(weeks: DataFrame, min_routes: float = MIN_ROUTES) -> DataFrame:
    """Compute rates per season, player and team, so a traded player's yards are attributed to the right team."""
    stints = weeks.groupBy("season", "gsis_id", "team").agg(
        count("*").alias("weeks"), *sum_aggregates()
    )
    team_count = count("*").over(Window.partitionBy("season", "gsis_id")).alias("teams")
    totals = stints.select(
        "season",
        "gsis_id",
        "team",
        team_count,
        "weeks",
        "routes",
        "targets",
        "receiving_yards",
    )
    return _with_rates(totals, min_routes)


def compute_rolling_yprr(weeks: DataFrame, min_routes: float = MIN_ROUTES) -> DataFrame:
    """Compute each week's yards per route run (YPRR) over the last four calendar weeks and the career to date.

    Each player has one row per week, so window size is bounded by the number of calendar weeks.
    """
    rolling_window = (
        Window.partitionBy("gsis_id", "season").orderBy("week").rangeBetween(-3, 0)
    )
    career_window = Window.partitionBy("gsis_id").orderBy("season", "week")
    career_totals = weeks.withColumns(
        {
            "career_routes": F.sum("routes").over(career_window),
            "career_yards": F.sum("receiving_yards").over(career_window),
        }
    )
    totals = career_totals.withColumns(
        {
            "routes_4w": F.sum("routes").over(rolling_window),
            "yards_4w": F.sum("receiving_yards").over(rolling_window),
        }
    )
    return totals.select(
        *PLAYER_WEEK_KEY,
        "routes_4w",
        "yards_4w",
        per_route_rate("yards_4w", "routes_4w", min_routes).alias("yprr_4w"),
        "career_routes",
        "career_yards",
        per_route_rate("career_yards", "career_routes", min_routes).alias(
            "career_yprr"
        ),
    )


def _with_rates(totals: DataFrame, min_routes: float) -> DataFrame:
    rates = {"yprr": "receiving_yards", "target_rate": "targets"}
    qualified = totals.where(col("routes") >= min_routes)
    return qualified.withColumns(
        {name: exact_ratio(col(stat), col("routes")) for name, stat in rates.items()}
    )
