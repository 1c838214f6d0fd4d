"""The five curated tables. They preserve all columns and duplicate rows from their source feeds."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from hashmark.functions.numbers import nan_to_null
from hashmark.operators.joins import join_lookup, skew_safe_left_join, fits_broadcast
from hashmark.operators.ranking import count_by_score, rank_score_counts
from hashmark.operators.relational import drop_columns_with_suffix, union_by_name
from hashmark.plans.selection import filter_by_position
from hashmark.scratch import materialize

DUPLICATE_SUFFIX = "_dup"


def players(
    registry: DataFrame, platform_ids: DataFrame, match_null_keys: bool = False
) -> DataFrame:
    """Left join skill-position players to the id map, giving one row per match, or a single row if unmatched.

    The registry takes precedence for shared columns. ``match_null_keys`` also joins players with a null id
    to every map row with a null id, as a pandas merge would.
    """
    enriched = skew_safe_left_join(
        filter_by_position(registry),
        platform_ids,
        "gsis_id",
        DUPLICATE_SUFFIX,
        match_null_keys,
    )
    return drop_columns_with_suffix(enriched, DUPLICATE_SUFFIX)


def with_weekly_rank(stat_lines: DataFrame) -> DataFrame:
    """Add each stat line's rank by provider score within its week and position; null if week or score is missing.

    Ties are common. As long as the distinct scores fit in a broadcast, the wide stat lines are not shuffled.
    """
    group_cols = ["season", "week", "position"]
    score_col = "fantasy_points_ppr"
    scored = stat_lines.withColumn(score_col, nan_to_null(score_col))
    counts = materialize(count_by_score(scored, group_cols, score_col))
    ranks = rank_score_counts(counts, group_cols, score_col).selectExpr(
        *group_cols, score_col, "double(rank) AS weekly_positional_rank"
    )
    if fits_broadcast(counts):
        ranks = broadcast(ranks)
    return join_lookup(scored, ranks, [*group_cols, score_col])


def player_stats(weekly_stats: DataFrame) -> DataFrame:
    """Return skill-position stat lines with their weekly positional rank."""
    return with_weekly_rank(filter_by_position(weekly_stats))


def snap_counts(snaps: DataFrame) -> DataFrame:
    """Return skill-position snap rows unchanged; see ``quality.checks`` for a cleaned version."""
    return filter_by_position(snaps)


def nextgen_stats(tracking_feeds: Iterable[DataFrame]) -> DataFrame:
    """Union the tracking feeds and filter to skill positions. Metrics missing from a row's feed are null."""
    return filter_by_position(union_by_name(tracking_feeds), column="player_position")


def opportunity(model_output: DataFrame) -> DataFrame:
    """Return the external model's expected values for skill positions."""
    return filter_by_position(model_output)
