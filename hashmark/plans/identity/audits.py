"""Audits for missing, duplicated and incorrectly linked player ids."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from hashmark.functions.names import normalize_name
from hashmark.operators.components import connected_components
from hashmark.operators.edit_distance import find_fuzzy_matches
from hashmark.operators.joins import join_lookup
from hashmark.operators.relational import drop_null_keys, union_by_name
from hashmark.plans.identity.resolution import build_crosswalk
from hashmark.plans.selection import filter_by_position
from hashmark.scratch import materialize

ID_SYSTEMS = ("gsis", "pfr", "sleeper", "media")


def find_unmatched_ids(
    plays: DataFrame,
    weekly_stats: DataFrame,
    opportunity: DataFrame,
    snaps: DataFrame,
    registry: DataFrame,
) -> DataFrame:
    """Find game feed ids missing from the registry, with the affected row count and season range."""
    sources = (
        (plays, "plays", "receiver_player_id", "gsis"),
        (weekly_stats, "weekly_stats", "player_id", "gsis"),
        (opportunity, "opportunity", "player_id", "gsis"),
        (snaps, "game_snaps", "pfr_player_id", "pfr"),
    )
    id_references = union_by_name(
        df.selectExpr(
            f"'{feed}.{column}' AS source",
            f"'{system}' AS id_system",
            f"{column} AS id",
            "season",
        )
        for df, feed, column, system in sources
    )
    feed_ids = (
        drop_null_keys(id_references, ["id"])
        .groupBy("source", "id_system", "id")
        .agg(
            count("*").alias("row_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    registry_ids = registry.selectExpr(
        "stack(2, 'gsis', gsis_id, 'pfr', pfr_id) AS (id_system, id)"
    ).distinct()
    return join_lookup(feed_ids, registry_ids, ["id_system", "id"], "left_anti").drop(
        "id_system"
    )


def find_id_collisions(resolved: DataFrame) -> DataFrame:
    """Find entries that share a resolved id, with how many share it and how many had it in their source record."""
    entries = materialize(
        resolved.select("sleeper_id", "gsis_id", "name", "position", "method")
    )
    collisions = (
        entries.where("gsis_id <> ''")
        .groupBy("gsis_id")
        .agg(
            count("*").alias("entries"),
            count_if(col("method") == "own").alias("owners"),
        )
        .where("entries > 1")
    )
    return join_lookup(entries, collisions, ["gsis_id"], "inner")


def find_id_map_conflicts(registry: DataFrame, platform_ids: DataFrame) -> DataFrame:
    """Find id mappings that link a player to a ``pfr_id`` that the registry assigns only to other players."""
    id_cols = ["gsis_id", "pfr_id"]
    mappings = (
        drop_null_keys(platform_ids, id_cols)
        .groupBy(*id_cols)
        .agg(count("*").alias("map_rows"))
    )
    unmatched = mappings.join(
        registry.select(*id_cols).distinct(), id_cols, "left_anti"
    )
    owners = build_crosswalk(registry).selectExpr(
        "pfr_id", "gsis_id AS owner_id", "display_name AS owner_name"
    )
    return join_lookup(unmatched, owners, ["pfr_id"], "inner")


def find_fuzzy_name_candidates(resolved: DataFrame, registry: DataFrame) -> DataFrame:
    """For each entry with a synthetic id, find registry ids with the same position and a name within two edits.

    Names are deduplicated before matching, so a name that many players share is compared only once.
    """
    unresolved = resolved.where("method = 'synthetic'").withColumn(
        "name", normalize_name("name")
    )
    probes = materialize(unresolved.select("sleeper_id", "position", "name")).where(
        "name <> ''"
    )
    registry_players = filter_by_position(
        drop_null_keys(registry, ["gsis_id", "display_name"])
    )
    targets = materialize(
        registry_players.select(
            "gsis_id", "position", normalize_name("display_name").alias("listed_name")
        )
    )
    name_matches = find_fuzzy_matches(
        probes, "name", targets.where("listed_name <> ''"), "listed_name", ["position"]
    )
    candidates = (
        join_lookup(targets, name_matches, ["position", "listed_name"], "inner")
        .groupBy("position", "name", "gsis_id")
        .agg(F.min("distance").alias("distance"))
    )
    return join_lookup(probes, candidates, ["position", "name"], "inner").select(
        "sleeper_id", "gsis_id", "distance"
    )


def cluster_ids(dfs: Iterable[DataFrame]) -> DataFrame:
    """Cluster ids from all systems by player, using connected components over ids that appear in the same row.

    A cluster with more than one canonical id indicates an incorrect link.
    """
    nodes = materialize(connected_components(union_by_name(map(_build_id_edges, dfs))))
    cluster_stats = nodes.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("node").startswith("gsis:")).alias("gsis_ids"),
    )
    return join_lookup(nodes, cluster_stats, ["component"]).selectExpr(
        "substring_index(node, ':', 1) AS id_system",
        "substring(node, instr(node, ':') + 1) AS id",
        "cluster_id",
        "cluster_size",
        "gsis_ids",
    )


def _build_id_edges(rows: DataFrame) -> DataFrame:
    """Build edges from each row's smallest ``system:id`` to every id in the row, including a self-loop."""
    node_exprs = [
        f"'{system}:' || nullif({system}_id, '')"
        for system in ID_SYSTEMS
        if f"{system}_id" in rows.columns
    ]
    ids = rows.selectExpr(f"array({', '.join(node_exprs)}) AS ids")
    return ids.selectExpr("array_min(ids) AS a", "explode(ids) AS b").where(
        "b IS NOT NULL"
    )
