"""Scalability tests covering physical plan shape and data skew.

The skewed groups are large enough that comparing their rows pairwise would take billions of comparisons.
"""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hashmark import Feeds, refresh_auction_values, refresh_curated
from hashmark.operators import joins
from hashmark.operators.edit_distance import find_fuzzy_matches
from hashmark.operators.joins import join_lookup, broadcast_summary, fits_broadcast
from hashmark.operators.neighbors import nearest_neighbors
from hashmark.operators.ranking import top_n_per_group
from hashmark.plans.routes.inputs import load_yprr
from hashmark.plans.valuation.inputs import load_scored_projections
from hashmark.plans.weekly.points import compute_teammate_correlations
from hashmark.query_index import all_queries
from hashmark.scratch import materialize
from hashmark.session import session_settings
from hashmark.sources.landing import land, land_feeds
from hashmark.sources.schemas import PLAYS
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def plan(spark, capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield explain


@pytest.fixture
def stored_plans(spark, plan, monkeypatch):
    """Capture the physical plan of every DataFrame checkpointed during a test."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan(df)) or original_checkpoint(df),
    )
    return plans


def test_weekly_ranks_scan_source_twice(spark, datasets, namespace, plan, stored_plans):
    tables = refresh_curated(
        Feeds(spark, datasets["tiny"]), namespace, tables=["player_stats"], dry_run=True
    )
    assert (
        "".join([plan(tables["player_stats"]), *stored_plans]).count(
            "weekly_stats.parquet"
        )
        == 2
    )


def test_auction_refresh_checkpoints_twice_and_sorts_once(
    spark, datasets, namespace, plan, stored_plans, monkeypatch
):
    write_plans, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: write_plans.append(plan(args[0]._df)) or parquet(*args),
    )
    refresh_auction_values(Feeds(spark, datasets["tiny"]), namespace)
    assert len(stored_plans) == 2 and len(write_plans) == 1
    assert "".join(stored_plans + write_plans).count("Exchange rangepartitioning") == 1
    ranks = [row.rank for row in namespace.read("player_auction_values").collect()]
    assert ranks == sorted(ranks)


@pytest.mark.parametrize(
    "name",
    [
        "shrunk_yprr",
        "blocking_adjusted_routes",
        "next_season_points_model",
        "opponent_adjusted_passing",
        "earned_auction_values",
        "fit_age_curve",
    ],
)
def test_no_join_shuffles_on_season_and_position_alone(
    spark, datasets, plan, stored_plans, name
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan_text = "".join(
            [plan(all_queries()[name](spark, datasets["tiny"])), *stored_plans]
        )
    for join_keys in re.findall(
        r"(?:SortMergeJoin|ShuffledHashJoin) \[(.*?)\], \[", plan_text
    ):
        assert set(re.findall(r"\b[a-z_]\w*\b(?!\()", join_keys)) - {
            "season",
            "position",
        }, join_keys


def test_oversized_summary_is_not_broadcast_or_truncated(spark, plan, monkeypatch):
    monkeypatch.setattr(joins, "SUMMARY_ROWS", 5)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.range(100).join(broadcast_summary(spark.range(50)), "id")
        assert "Broadcast" not in plan(joined_df) and joined_df.count() == 50


def test_size_estimates_do_not_compound_across_iterations(spark, capsys):
    df = spark.range(1000)
    for _ in range(8):
        df = materialize(df.join(df, "id"))
    df.explain("cost")
    assert "sizeInBytes=8.0 EiB" in capsys.readouterr().out and df.count() == 1000


def test_yprr_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, datasets, plan
):
    plan_text = plan(load_yprr(Feeds(spark, datasets["small"]), [2024, 2025]))
    scan = next(line for line in plan_text.splitlines() if "plays.parquet" in line)
    assert (
        "ReadSchema: struct<season:int,week:int,posteam:string,pass_attempt:double,sack:double>"
        in scan
    )
    assert re.search(
        r"PushedFilters: .*In\(season, \[2024,2025\]\).*pass_attempt", scan
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan_text)


def test_unbounded_tables_have_no_broadcast_hint(spark, datasets, plan):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feeds = Feeds(spark, datasets["small"])
        assert "Broadcast" not in plan(load_yprr(feeds)) + plan(
            load_scored_projections(feeds)
        )


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert fits_broadcast(spark.range(100_000))
    assert not fits_broadcast(spark.range(10_000_000))
    assert not fits_broadcast(
        spark.range(100).selectExpr("repeat(string(id), 500000) AS text")
    )
    assert not fits_broadcast(
        spark.range(100).selectExpr(
            "array(struct(binary(repeat(string(id), 500000)))) AS list"
        )
    )


def test_season_filter_prunes_landed_partitions(spark, datasets, tmp_path, plan):
    landed = land_feeds(Feeds(spark, datasets["awkward"]), str(tmp_path), feeds=[PLAYS])
    assert re.search(
        r"PartitionFilters: \[[^\]]*season = 2025", plan(landed.plays(2025))
    )


@pytest.mark.parametrize("seasons", [15, 40])
def test_landing_mixed_seasons_preserves_rows_without_sort_or_shuffle(
    spark, datasets, tmp_path, seasons
):
    plays = Feeds(spark, datasets["tiny"]).plays()
    mixed_seasons_df = plays.withColumn(
        "season", expr(f"1986 + pmod(hash(game_id, play_id), {seasons})")
    )
    landed = Feeds(spark, str(tmp_path))
    land(landed, PLAYS, mixed_seasons_df)

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    write_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in write_plan and not re.search(
        r"\b(Sort|Exchange)\b", write_plan
    )
    assert_same_rows(landed.plays(), mixed_seasons_df)


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    original = spark.conf.get(key)
    with ExitStack() as first_context:
        first_context.enter_context(session_settings(spark, {key: "7"}))
        with session_settings(spark, {key: "7"}):
            first_context.close()
            assert spark.conf.get(key) == "7"
    assert spark.conf.get(key) == original


def test_stats_json_is_parsed_once(spark, datasets, plan):
    assert (
        plan(load_scored_projections(Feeds(spark, datasets["small"]))).count(
            "from_json"
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, plan):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .*Partial", plan(top_n_per_group(df, ["key"], ["id"], 3))
    )


def test_lookup_join_against_aggregate_splits_skewed_partition(spark, plan):
    df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(spark, skew_conf):
        totals = join_lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("count"), F.sum("id")
        )
        assert totals.collect()[0][0] == 100_000**2 + 200_000
        assert "skew=true" in plan(totals)


def test_teammate_correlations_avoid_quadratic_join_on_skewed_game(spark):
    """All players share one skewed game, then each quarterback plays three more games with a single teammate."""
    stat_lines = spark.range(100_000).selectExpr(
        "id", "explode(sequence(1, 4)) AS week"
    )
    stat_lines = stat_lines.selectExpr(
        "string(id) AS player_id",
        "2025 AS season",
        "week",
        "if(id % 2 = 0, 'QB', 'WR') AS position",
        "if(week = 1, 'ALL', string(id DIV 2)) AS team",
        "'BBB' AS opponent_team",
        "week * 10 AS tenths",
    )
    pair_counts = (
        compute_teammate_correlations(stat_lines)
        .groupBy("weeks", "combined_points")
        .count()
    )
    assert collect_sorted_rows(pair_counts) == [(4, 20.0, 50_000)]


def test_nearest_neighbors_avoids_pairwise_comparison_of_duplicate_points(spark):
    points = spark.range(60_000).selectExpr(
        "'g' AS key", "id AS owner", "0 AS item", "0D AS x"
    )
    neighbors = nearest_neighbors(points, points, "key", ["x"], k=2)
    assert (
        neighbors.where("owner <> neighbor_owner AND distance = 0").count() == 120_000
    )


def test_fuzzy_matching_avoids_pairwise_comparison_on_common_surname(spark):
    names = spark.range(200_000).selectExpr(
        "id", "left(md5(string(id)), 10) || ' vale' AS name"
    )
    typos = names.where("id < 5000").selectExpr("substring(name, 2) AS typo")
    assert (
        find_fuzzy_matches(typos, "typo", names, "name")
        .where("typo = substring(name, 2)")
        .count()
        == 5_000
    )


def test_fuzzy_matching_shuffles_bounded_rows_per_name(spark):
    names = spark.range(5_000).selectExpr("left(md5(string(id)), 20) AS name")
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.setJobGroup("near-names", "near names", False)
    try:
        assert (
            find_fuzzy_matches(
                names.selectExpr("substring(name, 2) AS typo"), "typo", names, "name"
            ).count()
            == 5_000
        )
    finally:
        context.clearJobGroup()
    context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup("near-names")
        for stage in tracker.getJobInfo(job).stageIds
    }
    assert (
        0
        < sum(
            context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stage_ids
        )
        < 30 * 5_000
    )
