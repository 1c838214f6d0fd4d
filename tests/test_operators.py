"""Test the generic operators against brute-force results on multi-partition DataFrames."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from hashmark.operators.bootstrap import bootstrap_ratio_interval
from hashmark.operators.budget import allocate_budget
from hashmark.operators.components import connected_components
from hashmark.operators.edit_distance import find_fuzzy_matches
from hashmark.operators.joins import join_lookup, skew_safe_left_join, join_variants
from hashmark.operators.neighbors import nearest_neighbors
from hashmark.operators.ranking import top_n_per_group, with_rank
from hashmark.operators.relational import repeat_rows
from hashmark.operators.ridge import fit_two_way_effects
from hashmark.operators.sequences import with_row_number, with_trailing_sum
from hashmark.operators.versions import get_latest_versions
from hashmark.session import session_settings
from tests.brute_force import edit_distance, fit_ridge_effects
from tests.support import FORCE_SHUFFLE_CONF, table, collect_sorted_rows


@pytest.fixture(scope="module", autouse=True)
def several_partitions(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


def test_get_latest_versions_deduplicates_before_filtering(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("b", 2, "new"),
        ("b", 2, "new"),
        ("b", 1, None),
    ]
    df = table(spark, "key string, loaded_at int, text string", versions)
    assert collect_sorted_rows(get_latest_versions(df, ["key"])) == [
        ("a", 2, None),
        ("b", 2, "new"),
    ]
    assert collect_sorted_rows(
        get_latest_versions(df, ["key"], ["text"], keep=isnotnull("text"))
    ) == [("b", "new")]


def test_null_join_keys_match_only_when_enabled(spark):
    left = table(
        spark, "id string, Position string", [(None, "QB"), ("a", None), ("b", "TE")]
    )
    right = table(
        spark,
        "id string, position string",
        [(None, "x"), (None, "y"), ("a", "WR"), ("a", "WR")],
    )
    non_null_key_rows = [("a", None, "WR"), ("a", None, "WR"), ("b", "TE", None)]
    assert collect_sorted_rows(skew_safe_left_join(left, right, "id", "_dup")) == [
        (None, "QB", None),
        *non_null_key_rows,
    ]
    null_key_matches = [(None, "QB", "x"), (None, "QB", "y")]
    assert (
        collect_sorted_rows(
            skew_safe_left_join(left, right, "id", "_dup", match_nulls=True)
        )
        == null_key_matches + non_null_key_rows
    )
    assert collect_sorted_rows(
        join_lookup(left, right.select("id"), ["id"], "left_anti")
    ) == [(None, "QB"), ("b", "TE")]


@pytest.mark.parametrize("broadcasts", ["-1", "10m"])
def test_join_variants_pairs_rows_with_their_variants(spark, broadcasts):
    df = table(
        spark, "key string, id int", [("ab"[n % 2], n) for n in range(40)] + [("c", 40)]
    )
    variants = table(spark, "key string, variant int", [("a", 1), ("a", 2), ("b", 3)])
    expected = sorted(
        ("ab"[n % 2], n, variant)
        for n in range(40)
        for variant in ((3,) if n % 2 else (1, 2))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcasts}):
        assert collect_sorted_rows(join_variants(df, variants, "key", "id")) == expected


def test_repeat_rows_across_chunks(spark):
    df = table(
        spark, "id string, times bigint", [("a", 0), ("b", 1), ("c", 4), (None, 9)]
    )
    assert Counter(collect_sorted_rows(repeat_rows(df, "times", chunk_size=4))) == {
        ("b",): 1,
        ("c",): 4,
        (None,): 9,
    }


SCORES = (
    st.none() | st.sampled_from([0.0, -0.0, 1.0, 1.0001]) | st.floats(allow_nan=False)
)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), SCORES), min_size=20, max_size=80
    )
)
def test_with_rank_matches_brute_force(spark, records):
    df = table(
        spark,
        "id int, key string, score double",
        [(n, *record) for n, record in enumerate(records)],
    )
    ranked = with_rank(df, ["key"], "score", {"id_sum": "id"}).collect()
    assert len(ranked) == len(records)
    for row in ranked:
        peers = {
            n: score
            for n, (key, score) in enumerate(records)
            if key == row.key and score is not None
        }
        expected = (None,) * 4
        if row.score is not None:
            scores = list(peers.values())
            expected = (
                1 + sum(score > row.score for score in scores),
                scores.count(row.score),
                len(peers),
                sum(peers),
            )
        assert (row["rank"], row.ties, row.peers, row.id_sum) == expected


@pytest.mark.parametrize("limit", [3, 1_500])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_top_n_per_group(spark, group, limit):
    df = spark.range(4_000).withColumn("key", col("id") >= 100)
    groups = [range(4_000)] if not group else [range(100), range(100, 4_000)]
    expected = sorted(
        (n, rank) for ids in groups for rank, n in enumerate(ids[::-1][:limit], 1)
    )
    assert (
        collect_sorted_rows(
            top_n_per_group(df, group, [desc("id")], limit).select("id", "place")
        )
        == expected
    )


def test_row_numbers_and_trailing_sums_span_partition_and_block_boundaries(spark):
    rng = random.Random(1)
    records = [
        (
            n,
            rng.choice(["hot"] * 8 + ["cold", None]),
            rng.choice("xy"),
            rng.randrange(3),
        )
        for n in range(900)
    ]
    df = table(
        spark,
        "id int, key string, kind string, value int",
        rng.sample(records, len(records)),
    )
    numbered = with_row_number(
        df, ["key"], [desc("value"), "id"], "number", {"of_kind": ["kind"]}
    )
    actual = with_trailing_sum(
        numbered, ["key"], "number", "id", 7, "recent", block_size=10
    )

    expected = []
    for key in ("hot", "cold", None):
        ordered = sorted(
            (record for record in records if record[1] == key),
            key=lambda record: (-record[3], record[0]),
        )
        for index, record in enumerate(ordered):
            kind_row_number = sum(
                other[2] == record[2] for other in ordered[: index + 1]
            )
            trailing_sum = (
                sum(other[0] for other in ordered[max(index - 7, 0) : index])
                if index
                else None
            )
            expected.append((record[0], index + 1, kind_row_number, trailing_sum))
    assert collect_sorted_rows(
        actual.select("id", "number", "of_kind", "recent")
    ) == sorted(expected)


def compute_prices(spark, values, budget, slots, data_type):
    pool = table(spark, "rank int, value bigint", enumerate(values, 1)).withColumn(
        "value", col("value").cast(data_type)
    )
    return [
        row[-1]
        for row in collect_sorted_rows(allocate_budget(pool, "value", budget, slots))
    ]


@pytest.mark.parametrize("kind", ["double", "bigint"])
@pytest.mark.parametrize(
    ("budget", "slots", "values", "expected"),
    [
        pytest.param(20, 3, [5, 3, 2], [10, 6, 4], id="no drift"),
        pytest.param(9, 2, [1, 1], [5, 4], id="half to even"),
        pytest.param(11, 3, [1, 1, 1], [3, 4, 4], id="negative drift"),
        pytest.param(3000, 300, [3, 1], [2324, 676], id="fewer rows than slots"),
        pytest.param(9, 6, [1] * 6, [-1, 2, 2, 2, 2, 2], id="drift breaks the floor"),
        pytest.param(10, 2, [0, 0], [None, None], id="no value"),
    ],
)
def test_budget_allocation(spark, budget, slots, values, expected, kind):
    assert compute_prices(spark, values, budget, slots, kind) == expected


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.integers(0, 500), min_size=1, max_size=30).filter(any),
    st.integers(30, 5_000),
)
def test_prices_sum_to_budget(spark, values, budget):
    assert sum(compute_prices(spark, values, budget, 30, "double")) == budget


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(200)]
    star = [(f"s{n}", "s~hub") for n in range(100)] * 2
    edges = table(spark, "a string, b string", [*chain, *star, ("l", "l")])
    actual = collect_sorted_rows(connected_components(edges))
    assert len(actual) == 201 + 101 + 1
    assert sorted(
        prefix for prefix, _ in {(node[0], component) for node, component in actual}
    ) == ["c", "l", "s"]
    assert all(node[0] == component[0] for node, component in actual)


def test_fuzzy_matching_finds_exactly_the_pairs_within_two_edits(spark):
    rng, alphabet = random.Random(2), "ab é𝒜"

    def misspell(text):
        for _ in range(rng.randrange(4)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        return text

    targets = {
        "".join(rng.choices(alphabet, k=length)) for length in [*range(24), 60] * 3
    }
    probes = {misspell(text) for text in sorted(targets) for _ in range(6)}
    expected = sorted(
        (a, b, distance)
        for a in probes
        for b in targets
        if (distance := edit_distance(a, b, 2)) <= 2
    )
    actual = find_fuzzy_matches(
        table(spark, "a string", zip(probes)),
        "a",
        table(spark, "b string", zip(targets)),
        "b",
    )
    assert collect_sorted_rows(actual) == expected


def test_fuzzy_matching_finds_all_pairs_when_buckets_are_split_into_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr("hashmark.operators.edit_distance.TEXTS_PER_BLOCK", 16)
    monkeypatch.setattr("hashmark.operators.edit_distance.PAIRS_PER_BATCH", 200)
    rng = random.Random(5)

    def generate_name_rows():
        parts = [
            "".join(rng.choices("ab\0\U0001f3c8", k=rng.randrange(7)))
            for _ in range(60)
        ]
        texts = [
            text
            for part in parts
            for text in (
                part,
                f"{part} vale",
                f"sam {part}",
                f"{part}ann lee{part[:2]}",
            )
        ]
        return [
            (rng.choice(["QB", "WR", None]), text)
            for text in [*texts, "", "long " * 40 + parts[0][:1]] * 2
        ]

    probes = generate_name_rows()
    targets = generate_name_rows()
    pairs = {
        (key, a, b)
        for key, a in probes
        for target_key, b in targets
        if key == target_key
    }
    expected = [
        (key, a, b, distance)
        for key, a, b in pairs
        if (distance := edit_distance(a, b, 2)) <= 2
    ]
    left = table(spark, "key string, a string", [*probes, ("QB", None)])
    right = table(spark, "key string, b string", [*targets, ("QB", None)])
    actual = map(tuple, find_fuzzy_matches(left, "a", right, "b", ["key"]).collect())
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_nearest_neighbors_are_exact_with_duplicate_points_outliers_and_small_groups(
    spark,
):
    rng = random.Random(3)

    def sample_point():
        return rng.choice(
            [
                (0.0, 0.0, 0.0),
                (rng.gauss(0, 1), float(rng.randrange(3)), rng.expovariate(0.2)),
            ]
        )

    candidates = [("big", f"o{n // 8}", n % 8, *sample_point()) for n in range(1_600)]
    candidates += [("tiny", f"o{n}", 0, *sample_point()) for n in range(3)]
    queries = [
        (key, f"o{n}", *sample_point())
        for key in ("big", "tiny", "none")
        for n in range(60)
    ]
    queries.append(("big", "far", 90.0, -40.0, 0.0))
    feature_schema = "x double, y double, z double"
    actual = nearest_neighbors(
        table(spark, f"key string, owner string, {feature_schema}", queries),
        table(
            spark, f"key string, owner string, item int, {feature_schema}", candidates
        ),
        "key",
        ["x", "y", "z"],
        k=5,
        cell_size=12,
    ).collect()

    assert len(actual) == len(
        {(row.key, row.owner, row.neighbor_owner, row.neighbor_item) for row in actual}
    )
    for key, owner, *query_point in queries:
        distances = {
            c[1:3]: math.dist(c[3:], query_point)
            for c in candidates
            if c[0] == key and c[1] != owner
        }
        rows = sorted(
            (row for row in actual if (row.key, row.owner) == (key, owner)),
            key=lambda row: row.place,
        )
        assert [row.distance for row in rows] == pytest.approx(
            sorted(distances.values())[:5]
        )
        assert [r.distance for r in rows] == pytest.approx(
            [distances[r.neighbor_owner, r.neighbor_item] for r in rows]
        )


def test_two_way_effects_minimize_ridge_loss(spark):
    rng = random.Random(4)
    groups = {
        1: [
            (rng.choice("aaab"), rng.choice("abc"), rng.gauss(0, 5)) for _ in range(400)
        ],
        2: [("a", "a", 3.0)],
        3: [("a", "b", 0.0)],
    }
    df = table(
        spark,
        "g int, left string, right string, y double",
        [(g, *o) for g in groups for o in groups[g]],
    )
    pairs = df.groupBy("g", "left", "right").agg(
        count("*").alias("n"), F.sum("y").alias("total")
    )
    actual = {
        (r.g, r.side, r.key): r.effect
        for r in fit_two_way_effects(pairs, "g", 10).collect()
    }
    expected = {
        (g, *key): effect
        for g in groups
        for key, effect in fit_ridge_effects(groups[g], 10).items()
    }
    assert actual == pytest.approx(expected, abs=1e-9)


def test_bootstrap_bounds_approximate_reference_quantiles(spark):
    rng = np.random.default_rng(5)
    sizes = itertools.chain.from_iterable(
        itertools.repeat(size, 4) for size in range(3, 22)
    )
    samples = [
        (rng.integers(-5, 120, size) * 1.0, rng.integers(1, 50, size) * 1.0)
        for size in sizes
    ]
    df = spark.createDataFrame(
        [
            (n, numerators.tolist(), denominators.tolist())
            for n, (numerators, denominators) in enumerate(samples)
        ]
    )
    for n, bounds in df.select(
        "_1", bootstrap_ratio_interval(col("_2"), col("_3"))
    ).collect():
        numerators, denominators = samples[n]
        indices = rng.integers(len(numerators), size=(40_000, len(numerators)))
        quantiles = np.quantile(
            numerators[indices].sum(1) / denominators[indices].sum(1),
            [0.02, 0.08, 0.92, 0.98],
            method="inverted_cdf",
        )
        assert (
            quantiles[0] <= bounds.low <= quantiles[1]
            and quantiles[2] <= bounds.high <= quantiles[3]
        )
