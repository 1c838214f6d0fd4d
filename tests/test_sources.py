import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hashmark import Feeds, Namespace
from hashmark.plans.valuation import projections
from hashmark.scratch import materialize, get_shared_dir, temporary_tables
from hashmark.sources import documents
from hashmark.sources.id_map import IdMapUnavailableError, read_id_map
from hashmark.sources.landing import land_feeds
from hashmark.sources.schemas import GAME_SNAPS, PLAYS, SchemaError
from tests.support import (
    assert_same_rows,
    build_feed_table,
    table,
    collect_sorted_rows,
    write_feeds,
)

CSV_CONTENT = 'gsis_id,sleeper_id,name,draft_year,other.id\nG1,007,"Vale, ""Sam""\nJr.",2020,01\nNA,, é ,NA,""\n'
CSV_ROWS = [
    (None, None, " é ", None, None),
    ("G1", "007", 'Vale, "Sam"\nJr.', 2020, "01"),
]


def test_schema_validation_reports_all_errors(spark):
    plays = table(
        spark,
        "season string, week bigint, game_id string, pass_attempt int, sack double",
        [],
    )
    with pytest.raises(
        SchemaError, match="feed plays: season is string, not int; posteam is missing$"
    ):
        PLAYS.check(plays)


def test_id_map_prefers_valid_primary_source(spark, datasets):
    primary = f"{datasets['awkward']}/platform_ids.parquet"
    assert read_id_map(spark, primary, "unused.csv")[1:] == (primary, None)


@pytest.mark.parametrize(
    ("damage", "reported"),
    [
        ("missing", "does not exist"),
        ("not parquet", "is not a Parquet file"),
        ("broken page", "parquet"),
        ("no key", "gsis_id is missing"),
    ],
)
def test_unreadable_id_map_falls_back_to_csv(spark, tmp_path, caplog, damage, reported):
    primary = tmp_path / "ids.parquet"
    fallback = tmp_path / "ids.csv"
    fallback.write_text(CSV_CONTENT, encoding="utf-8")
    ids = build_feed_table(
        "platform_ids", [{"registry_id": str(n)} for n in range(500)]
    )
    # Simulate each failure mode of the primary source.
    if damage == "not parquet":
        primary.write_text("<html>Not found</html>")
    elif damage == "no key":
        pq.write_table(ids.drop_columns("gsis_id"), primary)
    elif damage == "broken page":
        pq.write_table(ids, primary)
        content = primary.read_bytes()
        primary.write_bytes(content[:4] + b"\xff" * 200 + content[204:])

    with caplog.at_level(logging.WARNING, "hashmark"):
        id_map = read_id_map(spark, str(primary), str(fallback))
    assert collect_sorted_rows(id_map.rows) == CSV_ROWS
    assert id_map.rows.inputFiles() == [], "the copy would be parsed again"
    assert (
        id_map.source == str(fallback)
        and reported in id_map.failure
        and id_map.failure in caplog.text
    )


@pytest.mark.parametrize("copy_exists", [False, True])
def test_id_map_raises_when_both_sources_fail(spark, tmp_path, copy_exists):
    if copy_exists:
        # The last row is intentionally truncated.
        (tmp_path / "b.csv").write_text(CSV_CONTENT + "G2,00", encoding="utf-8")
    with pytest.raises(IdMapUnavailableError, match="a.parquet.*b.csv"):
        read_id_map(spark, str(tmp_path / "a.parquet"), str(tmp_path / "b.csv"))


def test_read_directory_tolerates_missing_and_unknown_fields(spark, tmp_path):
    document = {
        "007": {"first_name": "Ann", "age": "28", "college": {"name": "x"}},
        "8": {},
        "9": None,
    }
    (tmp_path / "players.json").write_text(json.dumps(document, indent=2))
    directory = documents.read_directory(spark, str(tmp_path), multiline=True).select(
        "sleeper_id", "first_name", "age"
    )
    assert collect_sorted_rows(directory) == [
        ("007", "Ann", 28.0),
        ("8", None, None),
        ("9", None, None),
    ]


def test_projection_json_explodes_to_one_row_per_stat(spark, tmp_path):
    (tmp_path / "lines.json").write_text(
        '{"7": {"rec": 81, "rec_yd": "1.5"}, "8": {}}\n\n{"9": {"adp": null}}\n'
    )
    stats = projections.explode_stats(
        projections.with_stat_map(
            documents.read_projections(spark, str(tmp_path), 2026)
        )
    )
    assert collect_sorted_rows(stats.drop("season", "season_type")) == [
        ("7", "rec", 81.0),
        ("7", "rec_yd", 1.5),
        ("9", "adp", None),
    ]


def test_truncated_json_raises(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "players.json").write_text('{"7": {"first_name": "Ann"}, "8": {"fir')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        documents.read_directory(spark, str(tmp_path)).collect()


def test_reloading_season_overwrites_only_its_partition(spark, datasets, tmp_path):
    source = Feeds(spark, datasets["awkward"])
    landed = land_feeds(source, str(tmp_path / "landed"), feeds=[GAME_SNAPS])
    assert_same_rows(landed.snaps(), source.snaps())

    update_dir = write_feeds(
        tmp_path / "update",
        game_snaps=[{"season": 2025, "week": 9}, {"season": 2024, "week": 9}],
    )
    land_feeds(Feeds(spark, update_dir), landed.root, 2025, [GAME_SNAPS])
    assert collect_sorted_rows(landed.snaps(2025).select("week")) == [(9,)]
    assert_same_rows(landed.snaps([2011, 2024]), source.snaps([2011, 2024]))


def test_landing_empty_season_clears_its_partition(spark, datasets, tmp_path):
    source = Feeds(spark, datasets["awkward"])
    land_feeds(source, str(tmp_path), feeds=[GAME_SNAPS])
    landed = land_feeds(
        Feeds(spark, datasets["empty"]), str(tmp_path), [2025, 2030], [GAME_SNAPS]
    )
    assert_same_rows(landed.snaps(), source.snaps().where("season < 2025"))
    assert_same_rows(landed.snaps(2030), source.snaps(2030))


def test_replace_creates_then_fully_overwrites_table(spark, namespace):
    assert (
        namespace.read_if_exists("t") is None
        and collect_sorted_rows(namespace.row_counts()) == []
    )
    assert namespace.replace("t", spark.range(3), description='It\'s 100% "first"') == 3
    assert namespace.description("t") == 'It\'s 100% "first"'
    assert namespace.replace("t", table(spark, "a string, b int", [])) == 0
    spark.range(1).createOrReplaceTempView("not_stored")
    assert collect_sorted_rows(namespace.inventory()) == [("t", True, 0, 2, None)]


def test_replace_handles_orphaned_directory_from_interrupted_run(spark, namespace):
    spark.range(5).write.parquet(namespace.path("t"))
    assert namespace.replace("t", spark.range(2)) == 2


def test_ensure_registers_existing_table_missing_from_catalog(spark, namespace):
    namespace.replace(
        "t",
        table(spark, "id int, season int", [(1, 2024), (2, 2025)]),
        partition_by="season",
    )
    reopened = Namespace(spark, f"{namespace.name}_again", namespace.create())
    assert collect_sorted_rows(
        reopened.ensure("t", {"id": "int", "season": "int"}, "season")
    ) == [(1, 2024), (2, 2025)]


def test_write_raises_on_namespace_location_mismatch(spark, tmp_path):
    assert (
        Namespace(spark, "moved", f"file://{tmp_path}/old place/").replace(
            "t", spark.range(2)
        )
        == 2
    )
    assert (tmp_path / "old place" / "t").is_dir()
    with pytest.raises(ValueError, match="already exists at"):
        Namespace(spark, "moved", f"{tmp_path}/old").replace("t", spark.range(3))


def test_replace_all_propagates_write_failure_and_publishes_nothing(spark, namespace):
    failing_df = spark.range(1).where("raise_error('on purpose') IS NULL")
    with pytest.raises(PySparkException, match="on purpose"):
        namespace.replace_all({"good": spark.range(1), "bad": failing_df})
    assert namespace.table_names() == []


def test_run_removes_only_its_own_old_versions(spark, tmp_path):
    Namespace(spark, "versions", str(tmp_path)).replace("t", spark.range(1))
    second_run = Namespace(spark, "versions", str(tmp_path))
    for row_count in (2, 3, 4, 5):
        second_run.replace("t", spark.range(row_count))
    assert second_run.read("t").count() == 5
    assert [
        spark.read.parquet(version_dir).count()
        for version_dir in second_run.superseded("t")
    ] == [1, 4]
    assert len(list(Path(tmp_path, "t").glob("v*"))) == 3


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)
    assert materialize(spark.range(3)).count() == 3


def test_temporary_tables_are_deleted_on_context_exit(spark):
    with temporary_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 3 and all(path.exists() for path in files)
    assert files and not any(path.exists() for path in files)


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
