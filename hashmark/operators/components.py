"""Compute connected components by iterative graph contraction.

Each iteration merges every node into the minimum of itself and its neighbors, using a new hash ordering each
time. This removes a constant fraction of the nodes, even along chains, so the number of iterations is
logarithmic (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). An iteration is one
aggregation and two lookup joins, so a node's neighbors are never collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hashmark.operators.joins import join_lookup
from hashmark.scratch import Materializer, materialize


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to a ``component``, identified by one of its nodes.

    Node IDs must be non-null strings or numbers. An isolated node can be passed as a self-loop.
    """
    edges = materializer(edges)
    mappings: list[DataFrame] = []
    while not mappings or edges.count():
        mappings.append(materializer(_min_neighbors(edges, len(mappings))))
        edges = materializer(_contract_edges(edges, mappings[-1]))

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = join_lookup(mapping, final_labels, ["component"]).selectExpr(
            "node", "nvl(final, component) AS component"
        )
    return components


def _min_neighbors(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbors.

    The first iteration orders by node ID, which contracts a star centered on its smallest node in one step.
    """

    def build_sort_key(column: str) -> str:
        hash_expr = f"xxhash64({column}, {iteration})" if iteration else "0"
        return f"struct({hash_expr} AS draw, {column} AS id)"

    neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbor)")
    return neighbors.groupBy("node").agg(
        expr(
            f"min(least({build_sort_key('node')}, {build_sort_key('neighbor')})).id AS component"
        )
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    edges = edges.where("a <> b")
    for endpoint in ("a", "b"):
        edges = join_lookup(
            edges,
            mapping.selectExpr(f"node AS {endpoint}", f"component AS new_{endpoint}"),
            [endpoint],
            "inner",
        )
    cross_component_edges = edges.where("new_a <> new_b")
    return cross_component_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
