"""Tests for play analyses with dirty input and skewed games, including their shuffle plans. All plays are synthetic."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from hashmark import Feeds
from hashmark.definitions import get_definition
from hashmark.operators import groups
from hashmark.operators.groups import repartition_by_group
from hashmark.operators.versions import get_latest_versions
from hashmark.plans.plays import drives, teams
from hashmark.plans.selection import current_plays
from hashmark.query_index import all_queries
from hashmark.scratch import get_shared_dir
from hashmark.session import session_settings
from tests.support import (
    FORCE_SHUFFLE_CONF,
    assert_same_rows,
    at,
    build_feed_table,
    run_sql,
    collect_sorted_rows,
)

GATHERED_QUERIES = ["drive_summaries", "team_dropback_trend", "dropback_splits"]


@pytest.fixture(scope="module", autouse=True)
def several_partitions(spark):
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield


@pytest.fixture(
    params=[100, 6, 0],
    ids=["no game is crowded", "one game is crowded", "all games are crowded"],
)
def odd_plays(spark, monkeypatch, request):
    """Plays with duplicates, corrections that reassign or void a play, and nulls in each key column."""
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", request.param)
    defaults = {
        "season": 2025,
        "posteam": "AAA",
        "drive": 1,
        "down": 1,
        "play_type": "run",
        "loaded_at": at(9),
    }
    sack = {
        "game_id": "a",
        "play_id": 1,
        "play_time": at(1),
        "play_type": "pass",
        "sack": 1.0,
        "yards_gained": -4,
    }
    rows = [
        sack,
        sack,
        {
            "game_id": "a",
            "play_id": 2,
            "play_time": at(3),
            "yardline_100": 70,
            "yards_gained": 1,
        },
        {
            "game_id": "a",
            "play_id": 2,
            "play_time": at(3),
            "drive": 2,
            "posteam": "BBB",
            "loaded_at": at(10),
        },
        {"game_id": "a", "play_id": 3, "play_time": at(4), "touchdown": 1.0},
        {
            "game_id": "a",
            "play_id": 3,
            "play_time": at(4),
            "play_type": "no_play",
            "loaded_at": at(10),
        },
        {
            "game_id": "a",
            "play_id": 4,
            "play_time": at(5),
            "play_type": "punt",
            "yardline_100": 80,
        },
        {
            "game_id": "b",
            "play_id": 1,
            "posteam": None,
            "yardline_100": 25,
            "yards_gained": 3,
        },
        {
            "game_id": "b",
            "play_id": 2,
            "play_time": at(2),
            "season": None,
            "yards_gained": 22,
            "touchdown": 1.0,
        },
        {
            "game_id": "b",
            "play_id": None,
            "play_time": at(2),
            "drive": None,
            "down": None,
        },
        {"game_id": "b", "play_id": 5, "play_time": at(6), "loaded_at": None},
        {
            "game_id": None,
            "play_id": 1,
            "play_time": at(2),
            "play_type": "pass",
            "pass_attempt": 1.0,
        },
    ]
    return spark.createDataFrame(
        build_feed_table("plays", [defaults | row for row in rows])
    )


def get_shuffle_keys(df):
    """Return the partitioning columns of each hash shuffle in the physical plan, from last to first."""
    plan_text = re.sub(
        r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()
    )
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan_text)


def test_repartition_colocates_groups_and_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 10)
    num_partitions = 3 * spark.sparkContext.defaultParallelism
    [repartitioned_df] = repartition_by_group(
        spark.range(10 * num_partitions).selectExpr("id % 7 AS key"), "key"
    )
    assert repartitioned_df.rdd.getNumPartitions() == num_partitions
    assert repartitioned_df.select("key", spark_partition_id()).distinct().count() == 7


@pytest.mark.parametrize("hot", ["'hot'", "string(NULL)"])
def test_hot_key_duplicates_bypass_group_shuffle(spark, monkeypatch, hot):
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", 10)
    key_expr = f"if(id < 40, {hot}, string(id DIV 10)) AS key"
    df = spark.range(100).selectExpr(key_expr, "id % 2 AS item", "id AS loaded_at")
    assert [split_df.count() for split_df in repartition_by_group(df, "key")] == [
        60,
        40,
    ]

    latest_df = get_latest_versions(df, ["key", "item"], gather_by="key")
    assert get_shuffle_keys(latest_df) == ["key", "key, item"]
    assert collect_sorted_rows(latest_df) == collect_sorted_rows(
        get_latest_versions(df, ["key", "item"])
    )


def test_hot_keys_are_isolated_with_bounded_filter(spark, monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", 10)
    df = spark.range(100).selectExpr("if(id < 60, id DIV 20, id) AS key")
    for split_df in repartition_by_group(df, "key"):
        assert "Join" not in split_df._jdf.queryExecution().executedPlan().toString()

    monkeypatch.setattr(groups, "CROWDED_GROUPS", 2)
    [unshuffled_df] = repartition_by_group(df, "key")
    assert get_shuffle_keys(unshuffled_df) == [] and unshuffled_df.count() == 100


@pytest.mark.parametrize("name", GATHERED_QUERIES)
def test_queries_match_sql_definitions_with_skewed_games(
    spark, datasets, monkeypatch, name
):
    sizes = sorted(
        size
        for _, size in collect_sorted_rows(
            Feeds(spark, datasets["awkward"]).plays().groupBy("game_id").count()
        )
    )
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", sizes[len(sizes) // 2])
    assert_same_rows(
        all_queries()[name](spark, datasets["awkward"]),
        run_sql(get_definition(name), datasets["awkward"]),
    )


def test_drive_summaries_shuffle_plays_once(spark, datasets):
    assert get_shuffle_keys(
        drives.summarize_drives(Feeds(spark, datasets["tiny"]).plays())
    ) == ["game_id"]


def test_drive_summaries_handle_dirty_input(odd_plays):
    assert collect_sorted_rows(drives.summarize_drives(odd_plays)) == [
        (None, 1, "AAA", None, 1, 1, 0, "other"),
        ("a", 1, "AAA", None, 2, 1, -4, "punt"),
        ("a", 2, "BBB", None, 1, 0, 0, "other"),
        ("b", 1, None, 25, 2, 0, 25, "touchdown"),
    ]


def test_dropback_trend_deduplication_shuffles_by_game(spark, datasets, monkeypatch):
    captured = []
    monkeypatch.setattr(
        teams,
        "current_plays",
        lambda *args, **kwargs: captured.append(current_plays(*args, **kwargs))
        or captured[0],
    )
    teams.dropback_trend(Feeds(spark, datasets["tiny"]).plays())
    assert get_shuffle_keys(*captured) == ["game_id"]


def test_dropback_trend_handles_dirty_input(odd_plays):
    assert collect_sorted_rows(teams.dropback_trend(odd_plays, lookback=2)) == [
        (None, 1, "AAA", 2, 1.0),
        ("a", 1, "AAA", 1, None),
        ("a", 2, "BBB", 1, None),
        ("b", None, "AAA", 3, 1.0),
        ("b", 2, "AAA", 4, 0.5),
    ]


def test_dropback_trend_reads_each_shuffle_once_and_removes_temp_tables(
    spark, datasets
):
    plays = Feeds(spark, datasets["tiny"]).plays()
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.setJobGroup("dropback-trend", "dropback trend", False)
    try:
        teams.dropback_trend(plays).collect()
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup("dropback-trend")
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = [context.statusStore().lastStageAttempt(stage) for stage in stage_ids]
    records_written = sum(stage.shuffleWriteRecords() for stage in stages)
    assert 0 < sum(stage.shuffleReadRecords() for stage in stages) <= records_written
    assert not list(Path(urlparse(get_shared_dir(spark)).path).glob("temporary-*"))


def test_dropback_trend_orders_microsecond_and_pre_gregorian_timestamps(spark):
    times = [
        at(0) + timedelta(microseconds=2),
        at(0) + timedelta(microseconds=1),
        datetime(1500, 1, 1, tzinfo=UTC),
    ]
    play = {"game_id": "a", "posteam": "AAA", "play_type": "run", "loaded_at": at(1)}
    plays = build_feed_table(
        "plays",
        [play | {"play_id": n, "play_time": time} for n, time in enumerate(times)],
    )
    with session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS"}
    ):
        trend = teams.dropback_trend(spark.createDataFrame(plays))
        assert collect_sorted_rows(trend.select("play_id", "play_number")) == [
            (0, 3),
            (1, 2),
            (2, 1),
        ]


def test_dropback_splits_shuffle_only_by_game_and_cube_keys(spark, datasets):
    *cube_keys, play_keys = get_shuffle_keys(
        teams.dropback_splits(Feeds(spark, datasets["tiny"]).plays())
    )
    assert (
        play_keys == "game_id"
        and len(cube_keys) == 2
        and all("spark_grouping_id" in keys for keys in cube_keys)
    )


def test_dropback_splits_distinguish_null_season_from_grand_total(odd_plays):
    splits = (
        teams.dropback_splits(odd_plays)
        .where("posteam IS NULL AND down IS NULL")
        .drop("posteam", "down")
    )
    assert collect_sorted_rows(splits) == [
        (None, 1, 1, 0, 0.0, None),
        (None, 4, 2, 2, 0.5, -4.0),
        (2025, 3, 1, 2, 2 / 3, -4.0),
    ]
