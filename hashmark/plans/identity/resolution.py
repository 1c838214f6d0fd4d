"""Resolve player records from other feeds to the registry's canonical ``gsis_id``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
)

from hashmark.functions.names import full_name, match_key
from hashmark.functions.scoring import map_lookup
from hashmark.operators.joins import join_lookup
from hashmark.operators.relational import drop_null_keys
from hashmark.plans.selection import filter_by_position
from hashmark.settings import ID_OVERRIDES, SKILL_POSITIONS, SYNTHETIC_ID_PREFIX


def get_registry_order_column(registry: DataFrame) -> str:
    """Return the tie-breaker column for players with the same name: source order if available, otherwise the id."""
    return "src_order" if "src_order" in registry.columns else "gsis_id"


def build_crosswalk(registry: DataFrame) -> DataFrame:
    """Map each snap-feed id to one canonical id and name, taking the smallest id so the result is deterministic."""
    linked = drop_null_keys(registry, ["pfr_id", "gsis_id"])
    return linked.groupBy("pfr_id").agg(
        F.min("gsis_id").alias("gsis_id"),
        F.min(struct("gsis_id", "display_name"))["display_name"].alias("display_name"),
    )


def with_canonical_id(
    snaps: DataFrame, crosswalk: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``gsis_id`` to snap rows by joining the output of :func:`build_crosswalk`."""
    return join_lookup(
        snaps,
        crosswalk.selectExpr("pfr_id AS pfr_player_id", "gsis_id"),
        ["pfr_player_id"],
        how,
    )


def build_name_lookup(registry: DataFrame) -> DataFrame:
    """Return the first registry id and the distinct id count for each normalized name and position."""
    complete_records = drop_null_keys(registry, ["gsis_id", "display_name", "position"])
    return complete_records.groupBy(match_key("display_name").alias("match_key")).agg(
        min_by("gsis_id", get_registry_order_column(registry)).alias("gsis_id"),
        count_distinct("gsis_id").alias("distinct_ids"),
    )


def select_directory_players(
    directory: DataFrame, positions: Sequence[str] = SKILL_POSITIONS
) -> DataFrame:
    """Select directory entries for the given positions, with their full ``name``."""
    entries = filter_by_position(directory, positions)
    return entries.select(
        "sleeper_id", "gsis_id", full_name().alias("name"), "position", "team", "age"
    )


def with_name_match(
    players: DataFrame, registry: DataFrame, positions: Sequence[str] = SKILL_POSITIONS
) -> DataFrame:
    """Add ``matched_id``, the first registry id matching the row's name and position. Empty ids become null."""
    lookup = build_name_lookup(filter_by_position(registry, positions))
    matched_ids = lookup.selectExpr("match_key", "nullif(gsis_id, '') AS matched_id")
    keyed_players = players.withColumn("match_key", match_key("name"))
    return join_lookup(
        keyed_players, matched_ids, ["match_key"], match_nulls=True
    ).drop("match_key")


def with_override(
    players: DataFrame, overrides: Mapping[str, str] = ID_OVERRIDES
) -> DataFrame:
    """Add ``override_id`` from the manual overrides, matching on the exact name."""
    return players.withColumn("override_id", map_lookup(overrides, "name", "string"))


def coalesce_ids(candidates: DataFrame) -> DataFrame:
    """Set ``gsis_id`` to the highest-priority non-null id and record its source in ``method``."""
    ids_by_source = {
        "own": col("gsis_id"),
        "matched": col("matched_id"),
        "override": col("override_id"),
        "synthetic": concat(lit(SYNTHETIC_ID_PREFIX), "sleeper_id"),
    }
    method = coalesce(
        *(when(id_col.isNotNull(), source) for source, id_col in ids_by_source.items())
    )
    return candidates.withColumns(
        {"gsis_id": coalesce(*ids_by_source.values()), "method": method}
    )


def resolve_ids(
    players: DataFrame,
    registry: DataFrame,
    overrides: Mapping[str, str] = ID_OVERRIDES,
    positions: Sequence[str] = SKILL_POSITIONS,
) -> DataFrame:
    """Fill each missing ``gsis_id`` by name and position, falling back to an override, then a stable synthetic id.

    Few directory entries have a canonical id. No rows are dropped or duplicated, but players with the same
    name may resolve to the same id, so ``sleeper_id`` remains the key.
    """
    candidates = with_override(with_name_match(players, registry, positions), overrides)
    return coalesce_ids(candidates).drop("matched_id", "override_id")
