import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from hashmark.llm.queries import nearest_embeddings
from hashmark.llm.threshold_search import SortedLists, top_inner_products
from tests.llm.corpus import read_rows, get_sample_dir, write_corpus
from tests.support import collect_sorted_rows


def find_neighbors_brute_force(
    queries: dict, vectors: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    neighbors = []
    for query_id, query in sorted(queries.items()):
        candidates = {
            vec_id: vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own
        }
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return neighbors


def compute_expected_neighbors(data_dir: str) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in read_rows(data_dir, "embeddings", "vec_id", "embedding")
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    return find_neighbors_brute_force(
        {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 50 == 0},
        vectors,
        5,
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64,
        st.tuples(st.integers(1, 30), st.integers(1, 3)),
        elements=st.integers(-3, 3),
    ),
    st.data(),
)
def test_early_termination_preserves_tie_breaking(vectors, data):
    k = data.draw(st.integers(1, 4))
    query_id = data.draw(st.integers(0, len(vectors) - 1))
    indices, _, _ = SortedLists(vectors).search(
        vectors[[query_id]], k, np.array([query_id])
    )
    expected = find_neighbors_brute_force(
        {query_id: vectors[query_id]}, dict(enumerate(vectors)), k
    )
    assert indices[indices >= 0].tolist() == [vec_id for _, _, vec_id, _ in expected]


def test_upper_bound_prunes_most_low_dimensional_vectors():
    vectors = np.random.default_rng(1).normal(0, 1000, (20_000, 3)).astype(np.int64)
    _, scores, num_scored = SortedLists(vectors).search(
        np.array([[9, -2, 1]]), 5, np.array([-1])
    )
    assert scores[0].tolist() == sorted(vectors @ [9, -2, 1], reverse=True)[:5]
    assert num_scored < 1000


def test_sample_embeddings_match_brute_force(spark):
    assert collect_sorted_rows(
        nearest_embeddings(spark, get_sample_dir())
    ) == compute_expected_neighbors(get_sample_dir())


def test_handles_invalid_and_edge_case_vectors(spark, tmp_path):
    invalid_rows = [
        (1, None),
        (2, [1.0, None]),
        (3, [math.nan, 1.0]),
        (150, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (0, [0.5, -0.001]),
        (50, [0.0, 0.0]),
        (-100, []),
        (4, [1.0]),
        (4, [1.0]),
        (200, [3e6, 1.0, 2.0]),
    ]
    data_dir = write_corpus(tmp_path, embeddings=[*invalid_rows, *valid_rows])
    assert (
        collect_sorted_rows(nearest_embeddings(spark, data_dir))
        == compute_expected_neighbors(data_dir)
        != []
    )


def test_handles_multiple_blocks_duplicate_vectors_and_conflicting_columns(spark):
    rng = np.random.default_rng(2)
    vectors = {
        vec_id: [5, 5, -5, 5] if vec_id % 3 == 0 else rng.integers(-5, 6, 4).tolist()
        for vec_id in range(120)
    }
    schema = "vec_id long, embedding array<long>, id int, block int, score int"
    vectors_df = spark.createDataFrame(
        [(*entry, 0, 0, 0) for entry in vectors.items()], schema
    )
    neighbors_df = top_inner_products(
        vectors_df, vectors_df, 3, skip_own=False, block_components=100
    )
    assert collect_sorted_rows(neighbors_df) == find_neighbors_brute_force(
        vectors, vectors, 3, skip_own=False
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).collect() == []


def test_handles_empty_embeddings_table(spark, tmp_path):
    assert nearest_embeddings(spark, write_corpus(tmp_path)).collect() == []
