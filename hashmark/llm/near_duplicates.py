"""Near-duplicate clustering using an inverted-index join on MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node.
2. Index each node by every (coordinate, value) pair of its signature. Prune nodes with too many singleton
   posting lists to reach the match threshold, which eliminates most of a corpus.
3. Apply prefix filtering: each remaining node keeps its shortest posting lists, and any match must share one of
   them. Assign the node to the block of a hub found through those lists, and join each block with :class:`BlockJoin`.
4. Skip the largest group in each posting list, and compare its remaining nodes against the list's other blocks.
5. Compute the final groups as the connected components of all verified edges.

Candidate pairs are never emitted and block size is bounded, so the cost of a group is linear in its size.
Block-by-block comparison is only needed when many documents fall just below the threshold with each other.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from hashmark.llm.arrays import map_texts
from hashmark.llm.frames import explode_range
from hashmark.llm.minhash import SKETCH_TYPE, BlockJoin, MinHash
from hashmark.operators.components import connected_components
from hashmark.operators.joins import join_lookup, broadcast_if_small
from hashmark.scratch import Materializer, materialize, temporary_tables
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_HASHES = 2**19


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash | None = None,
    key: str = "doc_id",
    text: str = "text",
    block_hashes: int = BLOCK_HASHES,
) -> DataFrame:
    """Cluster near duplicates, returning ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    ``component_id`` is the smallest id in the connected component, and only that document is ``kept``. Every edge
    is verified against the full shingle sets. A block holds about ``block_hashes`` shingles and signature values;
    this setting does not affect the result.

    Texts that are null or contain no words have no shingles and match nothing; long texts are not truncated. Rows
    with a null id also match nothing, get a null component and are kept. Duplicate rows get identical results.
    Empty input returns no rows, and extra columns are ignored.
    """
    with temporary_tables(docs.sparkSession) as store:
        search = _NearDuplicateSearch(minhash or MinHash(), block_hashes, store)
        rows, candidates = search.screen(
            docs.select(col(key).alias("id"), col(text).alias("text"))
        )
        groups = store(
            connected_components(search.links(candidates), store).join(
                candidates.select("node", "id"), "node"
            )
        )
        group_ids = groups.groupBy("component").agg(F.min("id").alias("group_id"))
        labeled = join_lookup(
            rows,
            join_lookup(groups, group_ids, ["component"]).select("node", "group_id"),
            ["node"],
        )
        component = coalesce("group_id", "first_id")
        results = labeled.select(
            "id", "size", component, component.eqNullSafe(col("id"))
        )
        return materialize(results.toDF(key, "n_shingles", "component_id", "kept"))


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Rows that share an id are retained if any of them is kept, and are then deduplicated by text.
    """
    groups = near_duplicate_groups(docs, minhash, key, text).where(col(key).isNotNull())
    id_stats = groups.groupBy(col(key).alias("id")).agg(
        bool_or("kept").alias("kept"), count("*").alias("rows")
    )
    duplicate_ids = broadcast_if_small(id_stats.where("NOT kept OR rows > 1"))
    packed = docs.select(col(key).alias("id"), struct("*").alias("row"))
    retained = join_lookup(packed, duplicate_ids.select("id"), ["id"], "left_anti")
    shared_ids = duplicate_ids.where("kept").select("id")
    if not shared_ids.isEmpty():
        shared_id_rows = join_lookup(
            packed, shared_ids, ["id"], "left_semi"
        ).withColumn("text", col("row")[text])
        retained = retained.unionByName(
            shared_id_rows.dropDuplicates(["id", "text"]).drop("text")
        )
    return retained.select("row.*")


@dataclass(frozen=True)
class _NearDuplicateSearch:
    """Pipeline stages that turn texts into verified near-duplicate edges."""

    minhash: MinHash
    block_hashes: int
    store: Materializer

    def screen(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all rows with their nodes, and the candidate nodes with their full shingle sets."""
        with temporary_tables(docs.sparkSession) as temp_store:
            sketch = map_texts(self.minhash.sketch, "text", SKETCH_TYPE).alias("sketch")
            row_id = monotonically_increasing_id().alias("row")
            sketches = temp_store(
                docs.select("id", sketch).select("id", "sketch.*", row_id)
            )
            rows = self.store(_with_representative_nodes(sketches))
            nodes = broadcast_if_small(self._accompanied(sketches, rows), self.store)

        # Recomputing shingles for the candidates is cheaper than storing them for every document.
        sketch = map_texts(
            self.minhash.sketch_with_set, "text", f"{SKETCH_TYPE}, shingles binary"
        )
        joined = join_lookup(docs, nodes, ["id"], "inner").select(
            "id", "node", "digest", sketch.alias("sketch")
        )
        weight = (col("sketch.size") + self.minhash.coordinates).alias("weight")
        candidates = joined.where("digest = sketch.digest").select(
            "id", "node", weight, "sketch.signature", "sketch.shingles"
        )
        return rows, self.store(candidates.dropDuplicates(["node"]))

    def links(self, candidates: DataFrame) -> DataFrame:
        """Return enough verified edges (``a``, ``b``) to connect every group."""
        prefixes = self.store(_build_prefix_filter(candidates, self.minhash.matches))
        within_block = self.join_cells(
            self._home_cells(prefixes), candidates, among_residents=True
        )
        block_members = within_block.where("NOT guest").selectExpr(
            "node", "block", "merged AS group"
        )
        block_nodes = self.store(block_members.join(prefixes, "node"))
        cross_block = self.join_cells(
            self._visit_cells(block_nodes), candidates, among_residents=False
        )
        return (
            block_nodes.selectExpr("node AS a", "group AS b")
            .union(cross_block.select("group", "merged"))
            .where("a <> b")
        )

    def join_cells(
        self, assignments: DataFrame, candidates: DataFrame, among_residents: bool
    ) -> DataFrame:
        """Compare each cell's probes (``guest`` rows) with its block members, and add each node's ``merged`` group."""
        assignments = broadcast_if_small(
            assignments.withColumn("is_hub", expr("node = block.hub")), self.store
        )
        cells = join_lookup(
            candidates.select("node", "signature", "shingles"),
            assignments,
            ["node"],
            "inner",
        )
        schema = "node long, block struct<hub long, part long>, guest boolean, group long, merged long"
        return cells.groupBy("block", "part").applyInArrow(
            _make_cell_join(self.minhash, among_residents), schema
        )

    def _accompanied(self, sketches: DataFrame, rows: DataFrame) -> DataFrame:
        """Return the nodes that have enough shared posting lists to reach the match threshold."""
        is_node = expr("row = node AND digest IS NOT NULL")
        nodes = sketches.join(
            broadcast_if_small(rows.where(~is_node).select("row"), self.store),
            "row",
            "left_anti",
        )
        posting_lists = nodes.select("row", explode("signature").alias("list")).groupBy(
            "list"
        )
        singletons = posting_lists.agg(
            count("*").alias("length"), F.min("row").alias("node")
        ).where("length = 1")
        pruned = (
            singletons.groupBy("node")
            .count()
            .where(col("count") > self.minhash.coordinates - self.minhash.matches)
        )
        return (
            rows.where(is_node)
            .join(pruned, "node", "left_anti")
            .select("id", "node", "digest")
        )

    def _home_cells(self, prefixes: DataFrame) -> DataFrame:
        """Assign each node to one of the blocks of its ``hub``.

        A node's ``head`` is the most central node in its posting lists, and its hub is that node's head. The second
        hop also captures the peripheral nodes of a large group. Both are added to the node's block as probes, which
        connects the blocks of a group.
        """
        postings = prefixes.select(
            "node", "weight", "centrality", explode("lists").alias("list")
        )
        heads = postings.groupBy("list").agg(
            F.max(struct("centrality", "node")).alias("head")
        )
        nodes = join_lookup(postings, heads, ["list"]).groupBy("node", "weight")
        nodes = self.store(nodes.agg(expr("max(head).node AS head")))
        nodes = self.store(
            join_lookup(
                nodes, nodes.selectExpr("node AS head", "head AS hub"), ["head"]
            )
        )
        nodes, _ = self._split_by_weight(nodes, "hub")
        stack_expr = "stack(3, node, false, head, true, hub, true) AS (node, guest)"
        assignments = nodes.selectExpr(
            "struct(hub, part) AS block", stack_expr
        ).distinct()
        return assignments.withColumns({"part": lit(0), "group": col("node")})

    def _visit_cells(self, block_nodes: DataFrame) -> DataFrame:
        """Build the cross-block cell assignments, replicating each block once per partition of its probes.

        A block's probes are the nodes that share a posting list with it but are outside that list's largest group.
        Most of a node's posting lists reference the same blocks, so each list represents a hub's blocks as one
        range, and the ranges are merged per node before being exploded.
        """
        postings = block_nodes.select(
            "node", "weight", "block", "group", explode("lists").alias("list")
        )
        group_counts = postings.groupBy("list", "group").count()
        largest_groups = group_counts.groupBy("list").agg(
            expr("max(struct(count, group)).group AS largest")
        )
        probe_postings = self.store(
            join_lookup(postings, largest_groups, ["list"]).where(
                "NOT group <=> largest"
            )
        )
        bounds = F.min("block.part").alias("low"), F.max("block.part").alias("high")
        probe_targets = self.store(
            join_lookup(
                probe_postings,
                postings.groupBy("list", "block.hub").agg(*bounds),
                ["list"],
                "inner",
            )
            .where("hub <> block.hub OR low < high")
            .groupBy("node", "weight", "group", col("block").alias("home"), "hub")
            .agg(explode(sequence(F.min("low"), F.max("high"))).alias("part"))
            .selectExpr("node", "weight", "group", "home", "struct(hub, part) AS block")
            .where("block <> home")
        )
        probes, partition_counts = self._split_by_weight(probe_targets, "block")

        def assign_cells(df: DataFrame, part: Column, is_probe: bool) -> DataFrame:
            return df.select(
                "node",
                "block",
                part.alias("part"),
                "group",
                lit(is_probe).alias("guest"),
            )

        members = join_lookup(block_nodes, partition_counts, ["block"], "inner")
        return assign_cells(probes, col("part"), True).union(
            assign_cells(members, explode_range(col("parts")), False)
        )

    def _split_by_weight(
        self, nodes: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each key's nodes according to their total weight; return the nodes and ``parts`` per key."""
        counts = nodes.groupBy(key).agg(
            ceil(F.sum("weight") / self.block_hashes).alias("parts")
        )
        return (
            join_lookup(nodes, counts, [key]).withColumn(
                "part", pmod(xxhash64("node"), "parts")
            ),
            counts,
        )


def _with_representative_nodes(sketches: DataFrame) -> DataFrame:
    """Add ``node`` and ``first_id``, identifying the row with the smallest id among those with the same shingle set."""
    is_matchable = expr("size > 0 AND id IS NOT NULL")
    rows = sketches.select(
        "id", "row", "size", when(is_matchable, col("digest")).alias("digest")
    )
    representatives = rows.groupBy("digest").agg(
        F.min(struct("id", "row")).alias("first")
    )
    return join_lookup(rows, representatives, ["digest"]).selectExpr(
        *rows.columns, "nvl(first.row, row) AS node", "nvl(first.id, id) AS first_id"
    )


def _build_prefix_filter(candidates: DataFrame, min_matches: int) -> DataFrame:
    """Return each node's shared posting ``lists``, excluding the ``min_matches - 1`` longest.

    ``centrality`` is the total length of the remaining lists.
    """
    postings = candidates.select("node", "weight", explode("signature").alias("list"))
    lengths = (
        postings.groupBy("list").agg(count("*").alias("length")).where("length > 1")
    )
    total_length = "aggregate(prefix.length, 0L, (total, length) -> total + length)"
    # Force a sort-merge join: Spark estimates an exploded table by its pre-explode size and might broadcast it.
    return (
        join_lookup(postings, lengths.hint("merge"), ["list"], "inner")
        .groupBy("node", "weight")
        .agg(sort_array(collect_list(struct("length", "list"))).alias("shared"))
        .where(size("shared") >= min_matches)
        .selectExpr(
            "node",
            "weight",
            f"slice(shared, 1, size(shared) - {min_matches - 1}) AS prefix",
        )
        .selectExpr(
            "node", "weight", "prefix.list AS lists", f"{total_length} AS centrality"
        )
    )


def _make_cell_join(
    minhash: MinHash, among_residents: bool
) -> Callable[[pa.Table], pa.Table]:
    """Build the per-cell join function. A merged group takes the label of its first member (the hub, if present)."""

    def join_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(
            [("guest", "descending"), ("is_hub", "descending"), ("node", "ascending")]
        )
        num_probes = pc.sum(cell["guest"]).as_py()
        group_ids = cell["group"].to_numpy()
        _, first_indices, inverse = np.unique(
            group_ids, return_index=True, return_inverse=True
        )
        block_join = BlockJoin(
            minhash,
            cell["signature"].combine_chunks(),
            cell["shingles"].combine_chunks(),
        )
        merged = block_join.merge_groups(
            first_indices[inverse],
            len(cell) if among_residents else num_probes,
            num_probes,
        )
        return cell.select(["node", "block", "guest", "group"]).append_column(
            "merged", pa.array(group_ids[merged])
        )

    return join_cell
