"""Exact low-dimensional nearest neighbor search using equi-joins on the cells of a k-d tree.

The tree is encoded in a cell id column. Each level splits every cell at quantiles of its highest-variance feature,
until cells hold a few dozen candidates. A query first searches its own cell, which bounds the distance to its k-th
neighbor. It then traverses the tree from the root, visiting only cells whose bounding box is within that distance.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_size,
    col,
    count,
    dense_rank,
    expr,
    get,
    lit,
    percentile_approx,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from hashmark.operators.joins import join_lookup
from hashmark.operators.ranking import top_n_per_group
from hashmark.operators.relational import union_by_name
from hashmark.scratch import materialize

CELL_SIZE = 64
_MAX_CHILDREN = 8


def nearest_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    group_col: str,
    features: Sequence[str],
    k: int,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Find each query's ``k`` nearest candidates by Euclidean distance, in the same group but with a different owner.

    Both inputs have ``group_col``, ``owner`` and the non-null ``features``. An owner has one query per group and
    a few candidates, identified by ``item``. The result has ``group_col``, ``owner``, ``place``,
    ``neighbor_owner``, ``neighbor_item`` and ``distance``.
    """
    # Among identical candidates the first k + 1 owners suffice for any query, so further duplicates add no cost.
    point_window = Window.partitionBy(group_col, *features).orderBy("owner")
    pruned = candidates.withColumn("turn", dense_rank().over(point_window)).where(
        col("turn") <= k + 1
    )
    tagged_inputs = [
        pruned.select(
            group_col, "owner", "item", *features, lit(False).alias("is_query")
        ),
        queries.select(group_col, "owner", *features, lit(True).alias("is_query")),
    ]
    points = materialize(
        union_by_name(tagged_inputs).withColumn("cell", lit(0).cast("long"))
    )

    max_group_size = (
        points.where("NOT is_query")
        .groupBy(group_col)
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    num_cells = max(max_group_size / cell_size, 2)
    depth = math.ceil(math.log(num_cells, _MAX_CHILDREN))
    fanout = math.ceil(num_cells ** (1 / depth))
    for _ in range(depth):
        points = materialize(
            _split_cells(points, group_col, features, fanout, cell_size)
        )

    query_points = points.where("is_query").select(
        group_col, "owner", "cell", *features
    )
    candidate_points = points.where("NOT is_query")
    kth_in_cell = _select_k_nearest(
        _compute_squared_distances(query_points, candidate_points, group_col, features),
        group_col,
        k,
    ).where(col("place") == k)
    with_radius = query_points.join(
        kth_in_cell.selectExpr(group_col, "owner", "squared AS reach"),
        [group_col, "owner"],
        "left",
    )
    frontier = with_radius.fillna({"reach": math.inf}).withColumn(
        "cell", lit(0).cast("long")
    )
    for level in reversed(range(depth)):
        frontier = _expand_to_child_cells(
            frontier, candidate_points, group_col, features, fanout, fanout**level
        )
    within_radius = _compute_squared_distances(
        frontier, candidate_points, group_col, features
    ).where("squared <= reach")
    return _select_k_nearest(within_radius, group_col, k).selectExpr(
        group_col,
        "owner",
        "place",
        "neighbor_owner",
        "neighbor_item",
        "sqrt(squared) AS distance",
    )


def _split_cells(
    points: DataFrame,
    group_col: str,
    features: Sequence[str],
    fanout: int,
    cell_size: int,
) -> DataFrame:
    """Assign every point to a child of its cell. A small jitter distributes equal values across the children."""
    jittered = [col(name) + F.hash("owner", "item") * 1e-16 for name in features]
    quantiles = [child / fanout for child in range(1, fanout)]
    split_options = [
        struct(
            var_pop(value),
            lit(axis).alias("axis"),
            percentile_approx(value, quantiles, 200).alias("cuts"),
        )
        for axis, value in enumerate(jittered)
    ]
    best_split = when(count("*") > cell_size, array_max(array(*split_options)))
    splits = (
        points.where("NOT is_query")
        .groupBy(group_col, "cell")
        .agg(best_split.alias("split"))
    )
    value = get(array(*jittered), "split.axis")
    child = zeroifnull(
        array_size(F.filter("split.cuts", lambda threshold: value > threshold))
    )
    return (
        join_lookup(points, splits, [group_col, "cell"])
        .withColumn("cell", col("cell") * fanout + child)
        .drop("split")
    )


def _expand_to_child_cells(
    frontier: DataFrame,
    candidates: DataFrame,
    group_col: str,
    features: Sequence[str],
    fanout: int,
    leaves_per_child: int,
) -> DataFrame:
    """Replace each frontier cell with the children whose bounding box is within the query's search radius."""
    bounds = [
        expr(f"{agg}({name}) AS {agg}_{name}")
        for name in features
        for agg in ("min", "max")
    ]
    boxes = candidates.groupBy(
        group_col, expr(f"cell DIV {leaves_per_child} AS child")
    ).agg(*bounds)
    min_squared_distance = _sum_of_squares(
        f"greatest(min_{name} - {name}, {name} - max_{name}, 0)" for name in features
    )
    expanded = join_lookup(
        frontier,
        boxes.withColumn("cell", expr(f"child DIV {fanout}")),
        [group_col, "cell"],
        "inner",
    )
    return (
        expanded.where(f"{min_squared_distance} <= reach")
        .withColumn("cell", col("child"))
        .select(*frontier.columns)
    )


def _compute_squared_distances(
    queries: DataFrame, candidates: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    neighbor_cols = (
        f"{name} AS neighbor_{name}" for name in ("owner", "item", *features)
    )
    pairs = join_lookup(
        queries,
        candidates.selectExpr(group_col, "cell", *neighbor_cols),
        [group_col, "cell"],
        "inner",
    )
    squared_distance = _sum_of_squares(
        f"({name} - neighbor_{name})" for name in features
    )
    return pairs.where("owner <> neighbor_owner").withColumn(
        "squared", expr(squared_distance)
    )


def _select_k_nearest(pairs: DataFrame, group_col: str, k: int) -> DataFrame:
    order_by = ["squared", "neighbor_owner", "neighbor_item"]
    return top_n_per_group(
        pairs.select(group_col, "owner", *order_by), [group_col, "owner"], order_by, k
    )


def _sum_of_squares(terms: Iterable[str]) -> str:
    return " + ".join(f"{term} * {term}" for term in terms)
