"""Score actual weekly stat lines using the league's rules.

Points are stored as integer ``tenths``, so sums, ties and ranks are exact regardless of summation order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    rint,
    row_number,
)

from hashmark.functions.numbers import pearson_correlation
from hashmark.functions.scoring import league_points
from hashmark.operators.joins import join_lookup
from hashmark.operators.ranking import with_rank
from hashmark.operators.relational import drop_null_keys
from hashmark.plans.selection import current_lines, has_position
from hashmark.scratch import materialize
from hashmark.settings import DEFAULT_LEAGUE, League

# Maps each scored stat to its column in the weekly feed.
WEEKLY_COLUMNS = {
    "pass_yd": "passing_yards",
    "pass_td": "passing_tds",
    "pass_int": "passing_interceptions",
    "pass_2pt": "passing_2pt_conversions",
    "rush_yd": "rushing_yards",
    "rush_td": "rushing_tds",
    "rush_2pt": "rushing_2pt_conversions",
    "rec_yd": "receiving_yards",
    "rec_td": "receiving_tds",
    "rec_2pt": "receiving_2pt_conversions",
    "rec": "receptions",
    "fum_lost": "fumbles_lost",
}

_GAME_KEY = ["season", "week", "team", "opponent_team"]


def with_points_in_tenths(
    weekly_stats: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Add ``tenths``, the league points in tenths of a point, to every input row."""
    stats = weekly_stats.selectExpr(
        "*", *(f"zeroifnull({name}) AS {stat}" for stat, name in WEEKLY_COLUMNS.items())
    )
    return stats.withColumn(
        "tenths", rint(league_points(league) * 10).cast("long")
    ).drop(*WEEKLY_COLUMNS)


def score_latest_lines(
    weekly_stats: DataFrame, *extra_cols: str, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return the latest stat lines for the league's positions, with points in ``tenths`` and any ``extra_cols``.

    Scoring runs before deduplication, so one points column is shuffled instead of twelve stat columns.
    """
    columns = [
        "season_type",
        "position",
        "team",
        "opponent_team",
        "tenths",
        *extra_cols,
    ]
    return current_lines(
        with_points_in_tenths(weekly_stats, league),
        *columns,
        keep=has_position(league.positions),
    )


def aggregate_regular_seasons(
    weekly_stats: DataFrame, *mean_cols: str, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Compute the sum, mean, median and standard deviation of weekly points per regular season, player and position.

    Each stat in ``mean_cols`` adds its weekly mean as ``mean_<stat>``.
    """
    weeks = score_latest_lines(weekly_stats, *mean_cols, league=league).where(
        "season_type = 'REG'"
    )
    return weeks.groupBy("season", "player_id", "position").agg(
        expr("count(*) AS weeks"),
        expr("sum(tenths) / 10 AS points"),
        expr("sum(tenths) / (10 * count(*)) AS points_per_week"),
        expr("median(tenths) / 10 AS median_points"),
        expr("stddev_samp(tenths) / 10 AS stddev_points"),
        expr("sum(tenths) AS tenths"),
        *(expr(f"avg(zeroifnull({stat})) AS mean_{stat}") for stat in mean_cols),
    )


def rank_season_finishes(seasons: DataFrame) -> DataFrame:
    """Add ``finish``, the points rank within season and position, to :func:`aggregate_regular_seasons` output."""
    ranked = with_rank(materialize(seasons), ["season", "position"], "tenths")
    return ranked.withColumnRenamed("rank", "finish").drop("tenths", "ties", "peers")


def compute_points_allowed(lines: DataFrame) -> DataFrame:
    """Compute regular-season points allowed per game by defense and position. Rank 1 allows the most."""
    games = drop_null_keys(
        lines.where("season_type = 'REG'"), ["team", "opponent_team"]
    )
    defenses = (
        games.groupBy("season", col("opponent_team").alias("defense"), "position")
        .agg(
            count_distinct("week", "team").alias("games"),
            F.sum("tenths").alias("tenths"),
        )
        .selectExpr(
            "* EXCEPT (tenths)",
            "tenths / 10 AS points",
            "tenths / (10 * games) AS points_per_game",
        )
    )
    ranked = with_rank(materialize(defenses), ["season", "position"], "points_per_game")
    return ranked.withColumnRenamed("rank", "matchup_rank").drop("ties", "peers")


def compute_teammate_correlations(lines: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Correlate weekly points for quarterback-teammate pairs that share at least ``min_weeks`` games.

    A full self-join on the game key would blow up on a skewed game, so candidate pairs are generated with prefix
    filtering: each player's ``min_weeks - 1`` largest games by row count are excluded. A qualifying pair still
    shares at least one remaining game, so none is missed. Candidates are then compared over all their games.
    """
    player_games = materialize(
        drop_null_keys(lines, _GAME_KEY).selectExpr(
            *_GAME_KEY, "player_id", "position = 'QB' AS is_qb", "tenths"
        )
    )
    with_counts = join_lookup(
        player_games,
        player_games.groupBy(*_GAME_KEY).agg(count("*").alias("crowd")),
        _GAME_KEY,
    )
    size_window = Window.partitionBy("player_id", "is_qb").orderBy(
        desc("crowd"), *_GAME_KEY
    )
    prefix_games = with_counts.withColumn(
        "place", row_number().over(size_window)
    ).where(col("place") >= min_weeks)

    def select_qbs(df: DataFrame) -> DataFrame:
        return df.where("is_qb").selectExpr(
            *_GAME_KEY, "player_id AS qb_id", "tenths AS qb_tenths"
        )

    def select_teammates(df: DataFrame) -> DataFrame:
        return df.where("NOT is_qb").selectExpr(
            *_GAME_KEY, "player_id AS teammate_id", "tenths AS teammate_tenths"
        )

    pairs = (
        select_teammates(prefix_games)
        .join(select_qbs(prefix_games), _GAME_KEY)
        .select("qb_id", "teammate_id")
        .distinct()
    )
    teammate_weeks = join_lookup(
        pairs, select_teammates(player_games), ["teammate_id"], "inner"
    )
    return (
        join_lookup(
            teammate_weeks, select_qbs(player_games), ["qb_id", *_GAME_KEY], "inner"
        )
        .groupBy("qb_id", "teammate_id")
        .agg(
            count("*").alias("weeks"),
            expr("sum(qb_tenths + teammate_tenths) / 10 AS combined_points"),
            pearson_correlation("qb_tenths", "teammate_tenths", min_pairs=2).alias(
                "correlation"
            ),
        )
        .where(col("weeks") >= min_weeks)
    )
