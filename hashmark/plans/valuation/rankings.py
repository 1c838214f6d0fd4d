"""Value over replacement (VOR): what a player is worth beyond the last one whom the league needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, expr, when

from hashmark.functions.scoring import age_multiplier, map_lookup
from hashmark.operators.ranking import top_n_per_group
from hashmark.operators.relational import literal_table
from hashmark.operators.sequences import with_row_number
from hashmark.scratch import materialize
from hashmark.settings import DEFAULT_LEAGUE, League


def position_order() -> list[Column]:
    """Return the best-first sort order within a position. The ID tiebreaker makes ranks deterministic."""
    return [desc("dyn_val"), desc("proj_pts"), asc("sleeper_id")]


def overall_order() -> list[Column]:
    """Best first across positions. Most players have no value over replacement and go by their own value."""
    return [desc("vor_adj"), *position_order()]


def adjust_for_age(scored: DataFrame, league: League = DEFAULT_LEAGUE) -> DataFrame:
    """Add ``age_multiplier`` and the age-adjusted ``dyn_val``, since keeper leagues favor younger players."""
    with_multiplier = scored.withColumn(
        "age_multiplier", age_multiplier(league, col("age"))
    )
    return with_multiplier.withColumn("dyn_val", expr("proj_pts * age_multiplier"))


def replacement_levels(
    players: DataFrame, value_col: str, league: League, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the minimum value among the top ``demand`` players (or all, if fewer) per group and position."""
    keys = [*group_by, "position"]
    top_players = top_n_per_group(
        players.select(*keys, value_col),
        keys,
        [desc(value_col)],
        max(league.demand.values()),
    )
    within_demand = top_players.where(
        col("place") <= map_lookup(league.demand, "position", "int")
    )
    return within_demand.groupBy(*keys).agg(F.min(value_col).alias("replacement_level"))


def summarize_position_pools(
    adjusted: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Return demand, pool size and replacement level for each league position. The level is 0 for an empty pool."""
    values = materialize(adjusted.select("position", "dyn_val"))
    demand = [
        {"position": position, "demand": count}
        for position, count in league.demand.items()
    ]
    return (
        literal_table(adjusted.sparkSession, demand, "position string, demand int")
        .join(
            values.groupBy("position").agg(F.count("*").alias("pool_size")),
            "position",
            "left",
        )
        .join(replacement_levels(values, "dyn_val", league), "position", "left")
        .fillna(0)
    )


def with_replacement_level(
    adjusted: DataFrame, league: League = DEFAULT_LEAGUE
) -> DataFrame:
    """Add ``replacement_level`` with a broadcast join, since the lookup has only one row per league position."""
    adjusted = materialize(adjusted)
    return adjusted.join(
        broadcast(replacement_levels(adjusted, "dyn_val", league)), "position"
    )


def with_vor(players: DataFrame) -> DataFrame:
    """Add ``vor``, which is 0 for players at or below replacement level."""
    return players.withColumn("vor", expr("greatest(dyn_val - replacement_level, 0)"))


def with_qb_premium(valued: DataFrame, qb_premium: Column | float) -> DataFrame:
    """Add ``vor_adj``: ``vor`` with the scarcity premium applied to quarterbacks."""
    return valued.withColumn(
        "vor_adj", col("vor") * when(col("position") == "QB", qb_premium).otherwise(1.0)
    )


def value_players(scored: DataFrame, league: League = DEFAULT_LEAGUE) -> DataFrame:
    """Add ``dyn_val``, ``vor`` and ``vor_adj`` to one season's scored projections."""
    return with_qb_premium(
        with_vor(with_replacement_level(adjust_for_age(scored, league), league)),
        league.qb_premium,
    )


def rank_players(valued: DataFrame, by_position: bool = True) -> DataFrame:
    """Add the overall ``rank`` and, if ``by_position`` is set, ``pos_rank``. Ranks have no gaps or ties."""
    return with_row_number(
        valued,
        [],
        overall_order(),
        "rank",
        {"pos_rank": ["position"]} if by_position else None,
    )
