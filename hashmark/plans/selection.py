"""Shared row selection helpers: position and play filters, and deduplication of feeds to their latest versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lead, when

from hashmark.operators.relational import drop_null_keys
from hashmark.operators.versions import get_latest_versions
from hashmark.settings import SKILL_POSITIONS

PLAY_KEY = ["game_id", "play_id"]
STAT_LINE_KEY = ["player_id", "season", "week"]


def has_position(
    positions: Sequence[str] = SKILL_POSITIONS, column: str = "position"
) -> Column:
    """Return whether ``column`` is in ``positions``. Matching is case- and whitespace-sensitive."""
    return col(column).isin(*positions)


def filter_by_position(
    df: DataFrame, positions: Sequence[str] = SKILL_POSITIONS, column: str = "position"
) -> DataFrame:
    """Keep rows that exactly match one of ``positions``. Rows with a null position are dropped."""
    return df.where(has_position(positions, column))


def is_flag_set(column: str) -> Column:
    """Convert a 0/1 column of the play feed to a boolean, treating null as false."""
    return col(column).eqNullSafe(1)


def is_dropback() -> Column:
    """Return whether the play is a dropback: a pass attempt or a sack."""
    return is_flag_set("pass_attempt") | is_flag_set("sack")


def is_pass_or_run() -> Column:
    """Return whether the play is a pass or a run, as opposed to a kick or a stoppage."""
    return col("play_type").isin("pass", "run")


def current_plays(
    plays: DataFrame,
    *columns: Column | str,
    keep: Column | None = None,
    by_game: bool = False,
) -> DataFrame:
    """Return the key and ``columns`` of each play's latest version, if that version satisfies ``keep``.

    ``by_game`` co-locates each game's plays in one partition, unless the game is implausibly large.
    """
    return get_latest_versions(
        plays, PLAY_KEY, columns, keep, gather_by="game_id" if by_game else None
    )


def current_lines(
    weekly_stats: DataFrame, *columns: Column | str, keep: Column | None = None
) -> DataFrame:
    """Return the latest stat line for each player, season and week. Rows with a null key are dropped."""
    return get_latest_versions(
        drop_null_keys(weekly_stats, STAT_LINE_KEY), STAT_LINE_KEY, columns, keep
    )


def with_next_season(
    seasons: DataFrame, player_key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``next_<column>`` from the player's row for ``season + 1``, or null if there is none.

    ``seasons`` has one row per player and season, so each window partition is bounded by career length.
    """
    window = Window.partitionBy(*player_key).orderBy("season")
    is_consecutive = lead("season").over(window) == col("season") + 1
    return seasons.withColumns(
        {
            f"next_{name}": when(is_consecutive, lead(name).over(window))
            for name in columns
        }
    )
