"""Drive summaries and touchdown probabilities by down and field position."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from hashmark.plans.selection import current_plays, is_flag_set, is_dropback
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

PLAY_IDS_PER_BLOCK = 8_192

_DOWNS, _ZONES = 4, 10
_TOUCHDOWN, _DRIVE_OVER = -1, -2
_DRIVE_KEY = ["season", "game_id", "drive"]


def summarize_drives(plays: DataFrame) -> DataFrame:
    """Return one row per drive with its starting offense and yard line, play counts, yards and final outcome."""
    kick_types = ("punt", "field_goal")
    outcome = (
        when(is_flag_set("touchdown"), "touchdown")
        .when(is_flag_set("interception"), "interception")
        .when(col("play_type").isin(*kick_types), col("play_type"))
        .otherwise("other")
    )
    drive_plays = current_plays(
        plays,
        "drive",
        "posteam",
        "yardline_100",
        "yards_gained",
        is_dropback().alias("dropback"),
        outcome.alias("outcome"),
        keep=isnotnull("drive") & col("play_type").isin("pass", "run", *kick_types),
        by_game=True,
    )
    return drive_plays.groupBy("game_id", "drive").agg(
        min_by("posteam", "play_id").alias("posteam"),
        min_by("yardline_100", "play_id").alias("start_yardline"),
        count("*").alias("plays"),
        count_if("dropback").alias("dropbacks"),
        zeroifnull(F.sum("yards_gained")).alias("yards"),
        max_by("outcome", "play_id").alias("outcome"),
    )


def compute_touchdown_probabilities(
    plays: DataFrame, block_size: int = PLAY_IDS_PER_BLOCK
) -> DataFrame:
    """Compute the probability that a drive ends in a touchdown, by season, down and ten-yard zone.

    Drives are modeled as an absorbing Markov chain. Spark counts the observed transitions, reducing each
    season to a system of at most forty linear equations, which is solved exactly.
    """
    states = current_plays(
        plays,
        "season",
        "drive",
        expr(
            f"(bigint(down) - 1) * {_ZONES} + (bigint(yardline_100) - 1) DIV 10 AS state"
        ),
        is_flag_set("touchdown").alias("scored"),
        keep=expr(
            f"drive IS NOT NULL AND down BETWEEN 1 AND {_DOWNS} AND yardline_100 BETWEEN 1 AND 99"
        ),
    )
    by_season = _count_transitions(states, block_size).groupBy("season")
    return by_season.applyInPandas(
        _solve_markov_chain, "season int, down int, zone int, plays bigint, odds double"
    )


def _count_transitions(states: DataFrame, block_size: int) -> DataFrame:
    """Count plays by season, ``state`` and ``successor``.

    The successor window is partitioned by blocks of play ids, so no task holds a drive of unbounded length. Each
    block's last play stays a separate row in the aggregation and is then linked to the next block's first state.
    """
    block_window = Window.partitionBy(*_DRIVE_KEY, "block").orderBy("play_id")
    transitions = states.withColumn(
        "block", expr(f"play_id DIV {block_size}")
    ).withColumns(
        {
            "successor": lead("state").over(block_window),
            "opening": first("state").over(block_window),
        }
    )
    block_end = when(
        isnull("successor"), struct("game_id", "drive", "block", "opening")
    ).alias("end")
    counts = transitions.groupBy(
        "season", "state", "scored", "successor", block_end
    ).agg(count("*").alias("plays"))
    drive_window = Window.partitionBy("season", "end.game_id", "end.drive").orderBy(
        "end.block"
    )
    next_block_state = lead("end.opening").over(drive_window)
    successor = coalesce(
        when(col("scored"), _TOUCHDOWN), "successor", next_block_state, lit(_DRIVE_OVER)
    )
    resolved = counts.withColumn("successor", successor)
    return resolved.groupBy("season", "state", "successor").agg(
        F.sum("plays").alias("plays")
    )


def _solve_markov_chain(transitions: pd.DataFrame) -> pd.DataFrame:
    num_states = _DOWNS * _ZONES
    # Two extra columns hold the negatively indexed absorbing states: a touchdown, or any other end of the drive.
    counts = np.zeros((num_states, num_states + 2))
    counts[transitions["state"], transitions["successor"]] = transitions["plays"]
    plays = counts.sum(axis=1)
    observed = np.flatnonzero(plays)
    probs = np.linalg.solve(
        np.diag(plays[observed]) - counts[np.ix_(observed, observed)],
        counts[observed, _TOUCHDOWN],
    )
    return pd.DataFrame(
        {
            "season": transitions["season"].iloc[0],
            "down": observed // _ZONES + 1,
            "zone": observed % _ZONES + 1,
            "plays": plays[observed].astype("int64"),
            "odds": np.abs(probs.clip(0, 1)),
        }
    )
