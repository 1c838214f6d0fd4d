"""Exact top-k inner-product search with the threshold algorithm (Fagin, Lotem and Naor, 2001).

Vectors and queries are each hash-partitioned into blocks of bounded size, and a task searches one vector block
for one query block. It sorts the vectors by every dimension and scans each list from the top for positive query
weights and from the bottom for negative ones. Each vector encountered is scored in full. The values at the
current depth give an upper bound on the score of all unseen vectors, and a query terminates once that bound
falls below its k-th best score.

The bound falls quickly if a few dimensions dominate the score. For evenly distributed high-dimensional vectors
it falls slowly, and nearly every vector is scored.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    transform,
    when,
    xxhash64,
)

from hashmark.llm.frames import explode_range
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

BLOCK_COMPONENTS = 2**20

_SCORES_PER_BATCH = 2**21
_NO_SCORE = np.iinfo(np.int64).min + 1


def quantize(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    key_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` vectors, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer ``key_col`` and an integer array ``vector_col`` (see :func:`quantize`); other
    columns are ignored. Ties go to the smaller id. ``skip_own`` excludes the vector with the query's own id.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the smallest
    vector. Shorter vectors are zero-padded. If either input is empty, so is the result. Raises an error if the
    components are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries, num_query_blocks = _assign_blocks(
        queries, key_col, vector_col, block_components
    )
    vectors, num_vector_blocks = _assign_blocks(
        vectors, key_col, vector_col, block_components
    )
    query_replicas = queries.select(
        "id",
        "vector",
        col("block").alias("asking"),
        explode_range(num_vector_blocks).alias("held"),
    )
    vector_replicas = vectors.select(
        "id",
        "vector",
        explode_range(num_query_blocks).alias("asking"),
        col("block").alias("held"),
    )

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block.sort_by("id"), k, skip_own)

    block_pairs = query_replicas.groupBy("asking", "held").cogroup(
        vector_replicas.groupBy("asking", "held")
    )
    candidates = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


class SortedLists:
    """A matrix of vectors, with its row indices sorted by each dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.ascending = np.argsort(vectors, axis=0)

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top ``k`` row indices, their scores, and the number of rows scored.

        ``excluded_rows`` holds one row to skip per query. All queries scan the lists together, doubling the depth
        at each step. Results with fewer than ``k`` matches are padded with row index -1.
        """
        count, num_dims = self.vectors.shape
        rows = np.full((len(queries), k), -1)
        scores = np.full((len(queries), k), _NO_SCORE)
        seen = np.zeros(count, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and not seen.all():
            weights, depth_slice = queries[active], slice(
                depth, depth := min(count, max(1, 2 * depth))
            )
            # Always scan the first list, since an all-zero query would otherwise select none.
            from_top = (weights > 0).any(axis=0) | (np.arange(num_dims) == 0)
            seen_in_step = np.zeros(count, bool)
            seen_in_step[self.ascending[::-1][depth_slice, from_top]] = True
            seen_in_step[self.ascending[depth_slice, (weights < 0).any(axis=0)]] = True
            new_rows = np.flatnonzero(seen_in_step & ~seen)
            seen |= seen_in_step

            products = (weights @ self.vectors[new_rows].T).astype(np.int64)
            products[new_rows == excluded_rows[active, None]] = _NO_SCORE
            candidates = np.hstack(
                [rows[active], np.broadcast_to(new_rows, products.shape)]
            )
            rows[active], scores[active] = _best(
                candidates, np.hstack([scores[active], products]), k
            )

            low, high = self.vectors[
                self.ascending[[depth - 1, -depth]], np.arange(num_dims)
            ]
            upper_bound = (
                (weights * np.where(weights > 0, high, low))
                .sum(axis=1)
                .astype(np.int64)
            )
            # Continue on equality: an unseen row that ties with the k-th result could have a smaller id.
            active = active[upper_bound >= scores[active, -1]]
        return rows, scores, int(seen.sum())


def _assign_blocks(
    df: DataFrame, key_col: str, vector_col: str, block_components: int
) -> tuple[DataFrame, int]:
    df = df.select(
        col(key_col).cast("long").alias("id"),
        col(vector_col).cast("array<long>").alias("vector"),
    )
    valid_df = df.where(col("id").isNotNull() & forall("vector", isnotnull))
    deduplicated_df = materialize(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    num_components = deduplicated_df.selectExpr(
        "count(*) * greatest(max(size(vector)), 1)"
    ).first()[0]
    num_blocks = max(1, math.ceil(num_components / block_components))
    return (
        deduplicated_df.withColumn("block", pmod(xxhash64("id"), lit(num_blocks))),
        num_blocks,
    )


def _search_block(
    query_block: pa.Table, vector_block: pa.Table, k: int, skip_own: bool
) -> pa.Table:
    query_ids = query_block["id"].to_numpy()
    vec_ids = vector_block["id"].to_numpy()
    queries, vectors = _to_matrices(query_block["vector"], vector_block["vector"])
    excluded_rows = (
        pc.index_in(query_block["id"], pa.array(vec_ids if skip_own else vec_ids[:0]))
        .fill_null(-1)
        .to_numpy()
    )
    index = SortedLists(vectors)
    rows, scores = np.empty((2, len(queries), k), np.int64)
    batch_size = max(1, _SCORES_PER_BATCH // (len(vectors) + k))
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        rows[batch], scores[batch], _ = index.search(
            queries[batch], k, excluded_rows[batch]
        )
    is_match = rows >= 0
    return pa.table(
        {
            "query_id": query_ids[is_match.nonzero()[0]],
            "vec_id": vec_ids[rows[is_match]],
            "score": scores[is_match],
        }
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to zero-padded matrices of equal width.

    Uses float64, which multiplies faster than int64, if it can represent every inner product exactly.
    """
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    num_dims = max(int(sizes.max(initial=1)) for sizes in lengths)
    matrices = [np.zeros((len(sizes), num_dims), np.int64) for sizes in lengths]
    for matrix, sizes, column in zip(matrices, lengths, columns):
        matrix[np.arange(num_dims) < sizes[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    score_bound = math.prod(
        np.linalg.norm(matrix, axis=1).max(initial=0) for matrix in matrices
    )
    if score_bound >= 2**63:
        raise OverflowError(
            "the vectors are too long for 64-bit scores; quantize them with a smaller scale"
        )
    return (
        [matrix.astype(np.float64) for matrix in matrices]
        if score_bound < 2**52
        else matrices
    )


def _best(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` rows and scores, ordered by descending score and then by row index."""
    query_indices, positions = np.nonzero(
        scores >= np.partition(scores, -k, axis=1)[:, [-k]]
    )
    rows = rows[query_indices, positions]
    scores = scores[query_indices, positions]
    order = np.lexsort((rows, -scores, query_indices))
    top_indices = order[
        np.searchsorted(query_indices, np.arange(query_indices[-1] + 1))[:, None]
        + np.arange(k)
    ]
    return rows[top_indices], scores[top_indices]
