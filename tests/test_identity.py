import pytest

from hashmark.definitions import expand_dependencies
from hashmark.plans.identity import queries
from hashmark.plans.identity.resolution import resolve_ids
from tests.brute_force import edit_distance
from tests.support import run_sql, table, collect_sorted_rows

REGISTRY_ROWS = [
    (1, None, "Sam Vale", "WR"),
    (2, "G9", "Sam Vale", "WR"),
    (3, "G2", "Sam Vale II", "WR"),
]
REGISTRY_ROWS += [
    (4, "G3", "Sam Vale", "TE"),
    (5, "", "No Id", "RB"),
    (6, "G6", "No Id", "RB"),
]
REGISTRY_SCHEMA = (
    "src_order bigint, gsis_id string, display_name string, position string"
)
ENTRY_SCHEMA = "sleeper_id string, gsis_id string, name string, position string"


def test_resolves_ids_in_priority_order(spark):
    cases = [
        ("1", "G7", "Sam Vale", "WR", "G7", "own"),
        ("2", None, "Sam Vale Jr.", "WR", "G9", "matched"),
        ("3", None, "Sam Vale", "TE", "G3", "matched"),
        ("4", None, "New Kid", "RB", "OV2", "override"),
        ("5", None, "new kid", "RB", "SL_5", "synthetic"),
        ("6", "", "Sam Vale", "WR", "", "own"),
        ("7", None, "No Id", "RB", "SL_7", "synthetic"),
        ("8", None, None, "RB", "SL_8", "synthetic"),
    ]
    entries = table(spark, ENTRY_SCHEMA, [case[:4] for case in cases])
    resolved = resolve_ids(
        entries,
        table(spark, REGISTRY_SCHEMA, REGISTRY_ROWS),
        {"Sam Vale": "OV1", "New Kid": "OV2"},
    )
    assert collect_sorted_rows(resolved.select("sleeper_id", "gsis_id", "method")) == [
        (case[0], *case[4:]) for case in cases
    ]


def test_resolves_to_smallest_id_when_registry_has_no_source_order(spark):
    registry = table(spark, REGISTRY_SCHEMA, REGISTRY_ROWS).drop("src_order")
    entries = table(spark, ENTRY_SCHEMA, [("1", None, "Sam Vale", "WR")])
    assert resolve_ids(entries, registry, {}).first().gsis_id == "G2"


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_fuzzy_candidates_match_brute_force(spark, datasets, dataset):
    all_pairs_sql = """
-- uses: resolve_player_ids, normalized_names
SELECT r.sleeper_id, m.gsis_id, a.normalized AS entry_name, b.normalized AS listed_name
FROM resolve_player_ids r JOIN player_master m USING (position)
JOIN normalized_names a ON a.name = r.name JOIN normalized_names b ON b.name = m.display_name
WHERE method = 'synthetic' AND m.gsis_id IS NOT NULL AND a.normalized <> '' AND b.normalized <> ''
"""
    min_distances = {}
    for sleeper_id, gsis_id, a, b in collect_sorted_rows(
        run_sql(expand_dependencies(all_pairs_sql), datasets[dataset])
    ):
        min_distances[sleeper_id, gsis_id] = min(
            edit_distance(a, b, 2), min_distances.get((sleeper_id, gsis_id), 3)
        )
    expected = sorted(
        (*pair, distance) for pair, distance in min_distances.items() if distance <= 2
    )
    assert expected or dataset == "empty"
    assert (
        collect_sorted_rows(queries.fuzzy_name_candidates(spark, datasets[dataset]))
        == expected
    )
