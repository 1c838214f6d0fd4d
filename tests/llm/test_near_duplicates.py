import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from hashmark.llm import near_duplicates
from hashmark.llm.minhash import BlockJoin, MinHash
from hashmark.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from hashmark.llm.queries import near_duplicate_components
from hashmark.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_rows,
    get_sample_dir,
    write_corpus,
)
from tests.support import FORCE_SHUFFLE_CONF, table, collect_sorted_rows


def build_shingles(text: str | None) -> set[tuple]:
    words = tuple(re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()))
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_duplicates_brute_force(docs: list[tuple], threshold: str) -> list[tuple]:
    shingle_sets = {doc_id: build_shingles(text) for doc_id, text in docs}
    inverted_index = defaultdict(set)
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for doc_id, shingles in shingle_sets.items():
        for other_id in set().union(*(inverted_index[shingle] for shingle in shingles)):
            if len(shingles & shingle_sets[other_id]) >= Fraction(threshold) * len(
                shingles | shingle_sets[other_id]
            ):
                pair = {component[doc_id], component[other_id]}
                component = {
                    member: min(pair) if label in pair else label
                    for member, label in component.items()
                }
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return sorted(
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id, _ in docs
    )


def test_minhash_signatures_estimate_jaccard_similarity():
    texts = [
        text
        for seed in range(300)
        for text in (
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), seed, 4),
        )
    ]
    signatures = (
        MinHash()
        .sketch(pa.array(texts))
        .field("signature")
        .flatten()
        .to_numpy()
        .reshape(300, 2, 128)
    )
    pairs = [
        (build_shingles(left), build_shingles(right))
        for left, right in zip(texts[::2], texts[1::2])
    ]
    similarity = np.array(
        [len(left & right) / len(left | right) for left, right in pairs]
    )
    errors = (signatures[:, 0] == signatures[:, 1]).mean(axis=1) - similarity
    z_scores = errors / np.sqrt(similarity * (1 - similarity) / 128)
    assert abs(z_scores.mean()) < 0.2 and 0.85 < z_scores.std() < 1.15


def test_skipping_long_posting_lists_finds_all_collisions():
    minhash = MinHash()
    base_text = generate_text(1, 200)
    sketches = minhash.sketch_with_set(
        pa.array(
            [replace_random_words(base_text, seed, seed % 14) for seed in range(60)]
        )
    )
    join = BlockJoin(minhash, sketches.field("signature"), sketches.field("shingles"))
    is_candidate = (join.signatures[:, None] == join.signatures).sum(
        axis=2
    ) >= minhash.matches
    assert 0.2 < is_candidate.mean() < 0.8
    for probe in range(60):
        assert (
            sorted(join.colliding(probe, np.ones(60, bool)))
            == np.flatnonzero(is_candidate[probe]).tolist()
        )


def test_sample_corpus(spark):
    expected = cluster_duplicates_brute_force(
        read_rows(get_sample_dir(), "documents", "doc_id", "text"), "0.85"
    )
    assert (
        collect_sorted_rows(near_duplicate_components(spark, get_sample_dir()))
        == expected
    )


def test_edge_case_texts_duplicate_rows_and_threshold_boundary(spark, tmp_path):
    words = [f"w{i}" for i in range(48)]
    long_text = generate_text(5, 120_000)
    at_threshold = [words[:24], words[:21]]
    below_threshold = [words[24:], words[24:44]]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *map(" ".join, at_threshold + below_threshold),
        "ONE\n",
        "a b",
        "a b c",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    docs = [*enumerate(texts), (3, texts[3]), (14, texts[14])]
    actual = collect_sorted_rows(
        near_duplicate_components(
            spark, write_corpus(tmp_path, documents=[*docs, (None, "one")])
        )
    )
    assert actual == [
        (None, 1, None, True),
        *cluster_duplicates_brute_force(docs, "0.85"),
    ]
    assert (15, 17, 14, False) in actual and (17, 16, 17, True) in actual


def test_transitive_chains_and_borderline_pairs_across_small_blocks(spark):
    chain = [generate_text(1, 150)]
    for step in range(60):
        chain.append(replace_random_words(chain[-1], step, 2))
    borderline = [
        replace_random_words(generate_text(2, 150), seed, 2 + seed % 3)
        for seed in range(120)
    ]
    texts = [*borderline[:60], *chain[::-1], *borderline[60:]]
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        actual = collect_sorted_rows(
            near_duplicate_groups(documents(spark, texts), block_hashes=4000)
        )
    assert actual == cluster_duplicates_brute_force(list(enumerate(texts)), "0.8")
    assert 20 < sum(is_canonical for *_, is_canonical in actual) < 120


def test_large_cluster_join_has_bounded_cell_size_and_linear_cost(spark, monkeypatch):
    cell_sizes = []
    join_cells = near_duplicates._NearDuplicateSearch.join_cells

    def spy_join_cells(search, assignments_df, *args, **kwargs):
        cell_sizes.extend(
            row["count"]
            for row in assignments_df.groupBy("block", "part").count().collect()
        )
        return join_cells(search, assignments_df, *args, **kwargs)

    monkeypatch.setattr(
        near_duplicates._NearDuplicateSearch, "join_cells", spy_join_cells
    )
    base_text = generate_text(3, 200)
    texts = [replace_random_words(base_text, seed, 1) for seed in range(1500)] + [
        base_text
    ] * 1500
    groups_df = near_duplicate_groups(documents(spark, texts), block_hashes=16_000)
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 3000)]
    assert max(cell_sizes) < 100 and sum(cell_sizes) < 1700


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(4, 100)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 1, 1)),
        (None, text),
        (1, None),
        (2, None),
        (3, "a"),
        (3, "b"),
    ]
    extra_columns = {name: lit(7) for name in ("kept", "id", "row")}
    docs_df = table(spark, "doc_id bigint, text string", rows).withColumns(
        extra_columns
    )
    expected = [(None, text), (1, None), (2, None), (3, "a"), (3, "b"), (5, text)]
    assert collect_sorted_rows(drop_near_duplicates(docs_df)) == [
        (*row, 7, 7, 7) for row in expected
    ]


def test_empty_corpus_and_too_few_minhash_coordinates(spark, tmp_path):
    assert near_duplicate_components(spark, write_corpus(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="enough coordinates"):
        MinHash(0.1, coordinates=16)
