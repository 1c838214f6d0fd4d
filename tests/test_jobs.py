import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hashmark import (
    Feeds,
    Namespace,
    refresh_auction_values,
    refresh_curated,
    refresh_default,
    refresh_yprr,
)
from hashmark.definitions import get_definition
from hashmark.jobs import analysis, incremental
from hashmark.plans.routes.estimate import YPRR_COLUMNS, YPRR_DESCRIPTION
from hashmark.session import session_settings
from hashmark.sources.landing import land_feeds
from hashmark.sources.schemas import GAME_FEEDS, GAME_SNAPS, SchemaError
from tests.support import (
    assert_same_rows,
    at,
    build_feed_table,
    run_sql,
    collect_sorted_rows,
    write_feeds,
)

TABLE_DEFINITIONS = {
    "players": "players_table",
    "player_stats": "player_stats_table",
    "snap_counts": "snap_counts_table",
    "nextgen_stats": "nextgen_stats_table",
    "ff_opportunity": "opportunity_table",
    "yprr_proxy": "refresh_yprr",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def stop(*_, **__):
    raise SimulatedCrash


def partition_feeds_by_season(
    source, target, transform=lambda feed, season, arrow_table: arrow_table
):
    """Copy a feed directory, partitioning the 2024 and 2025 game feeds by season."""
    shutil.copytree(
        source,
        target,
        ignore=shutil.ignore_patterns(*(f"{feed.name}.parquet" for feed in GAME_FEEDS)),
    )
    for feed in GAME_FEEDS:
        for season in (2024, 2025):
            arrow_table = pq.read_table(
                f"{source}/{feed.name}.parquet", filters=[("season", "=", season)]
            )
            (
                partition_dir := target / f"{feed.name}.parquet" / f"season={season}"
            ).mkdir(parents=True)
            pq.write_table(
                transform(feed, season, arrow_table.drop_columns("season")),
                partition_dir / "a.parquet",
            )
    return str(target)


def test_dry_run_returns_tables_without_writing(spark, datasets, namespace):
    feeds = Feeds(spark, datasets["awkward"])
    assert list(refresh_default(feeds, namespace, dry_run=True)) == list(
        TABLE_DEFINITIONS
    )
    assert refresh_auction_values(feeds, namespace, dry_run=True).count() > 0
    assert not spark.catalog.databaseExists(namespace.name)


def test_rerun_after_crash_writes_all_tables(spark, datasets, namespace, monkeypatch):
    feeds = Feeds(spark, datasets["awkward"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Namespace, "describe", stop)
        refresh_default(feeds, namespace)
    refresh_default(feeds, namespace)
    assert namespace.table_names() == sorted(TABLE_DEFINITIONS)
    assert namespace.description("yprr_proxy") == YPRR_DESCRIPTION
    for name, definition_name in TABLE_DEFINITIONS.items():
        assert_same_rows(
            namespace.read(name), run_sql(get_definition(definition_name), feeds.root)
        )


def test_writes_nothing_if_last_input_fails_schema_validation(
    spark, tmp_path, namespace
):
    feeds = Feeds(spark, write_feeds(tmp_path))
    pq.write_table(
        build_feed_table("plays", []).drop_columns("sack"), tmp_path / "plays.parquet"
    )
    with pytest.raises(SchemaError, match="sack is missing"):
        refresh_default(feeds, namespace)
    assert namespace.table_names() == []


def test_corrupt_file_leaves_published_tables_unchanged(
    spark, datasets, tmp_path, namespace
):
    def snapshot_tables():
        return {
            name: (
                collect_sorted_rows(namespace.read(name)),
                namespace.description(name),
            )
            for name in TABLE_DEFINITIONS
        }

    root = partition_feeds_by_season(datasets["awkward"], tmp_path / "feeds")
    refresh_default(Feeds(spark, root), namespace, 2024, [2024])
    before = snapshot_tables()
    # Simulate corruption that leaves the Parquet footer intact, so only reading the rows fails.
    partition_dir = tmp_path / "feeds/game_snaps.parquet/season=2025"
    valid_bytes = (partition_dir / "a.parquet").read_bytes()
    (partition_dir / "b.parquet").write_bytes(
        valid_bytes[:4] + b"\xff" * 200 + valid_bytes[204:]
    )
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        with pytest.raises(Exception, match="b.parquet"):
            refresh_default(Feeds(spark, root), namespace)
    assert (
        repr(snapshot_tables()) == repr(before)
        and before["yprr_proxy"][1] == YPRR_DESCRIPTION
    )

    (partition_dir / "b.parquet").unlink()
    refresh_default(Feeds(spark, root), namespace)
    assert collect_sorted_rows(
        namespace.read("snap_counts").select("season").distinct()
    ) == [(2025,)]


def test_each_season_keeps_its_own_schema(spark, datasets, tmp_path, namespace):
    def add_season_specific_column(feed, season, arrow_table):
        return arrow_table.append_column(f"of_{season}", arrow_table["week"])

    feeds = Feeds(
        spark,
        partition_feeds_by_season(
            datasets["awkward"], tmp_path / "feeds", add_season_specific_column
        ),
    )
    tables = refresh_curated(
        feeds, namespace, tables=list(TABLE_DEFINITIONS)[1:5], dry_run=True
    )
    assert all(
        "of_2025" in df.columns and "of_2024" not in df.columns
        for df in tables.values()
    )

    landed = land_feeds(feeds, str(tmp_path / "landed"), feeds=[GAME_SNAPS])
    assert landed.snaps(2024).columns == [*GAME_SNAPS.schema.names, "of_2024"]
    not_null_flags = (
        landed.snaps()
        .where("week IS NOT NULL")
        .selectExpr("season", "isnotnull(of_2024)", "isnotnull(of_2025)")
    )
    assert collect_sorted_rows(not_null_flags.distinct()) == [
        (2024, True, False),
        (2025, False, True),
    ]


def test_schema_error_reports_season_with_missing_column(
    spark, datasets, tmp_path, namespace
):
    def drop_required_column(feed, season, arrow_table):
        return (
            arrow_table.drop_columns("position")
            if (feed, season) == (GAME_SNAPS, 2025)
            else arrow_table
        )

    feeds = Feeds(
        spark,
        partition_feeds_by_season(
            datasets["awkward"], tmp_path / "feeds", drop_required_column
        ),
    )
    with pytest.raises(
        SchemaError, match="game_snaps, season 2025: position is missing"
    ):
        refresh_curated(feeds, namespace)
    assert namespace.table_names() == [] and feeds.snaps(2024).count() > 0


def test_curated_tables_preserve_extra_columns_and_fall_back_to_csv(
    spark, datasets, tmp_path, namespace
):
    shutil.copytree(
        datasets["awkward"],
        tmp_path,
        dirs_exist_ok=True,
        ignore=shutil.ignore_patterns("platform_ids*"),
    )
    for path in tmp_path.glob("*.parquet"):
        arrow_table = pq.read_table(path)
        pq.write_table(
            arrow_table.append_column(
                "new.measure", pa.array([1.5] * len(arrow_table))
            ),
            path,
        )
    (tmp_path / "platform_ids.csv").write_text(
        "gsis_id,position,league_id,old_dup\nG1,K,007,x\n"
    )

    tables = refresh_curated(Feeds(spark, str(tmp_path)), namespace, 2024)
    assert all("new.measure" in df.columns for df in tables.values())
    assert tables["players"].columns[-2:] == ["new.measure", "league_id"]
    assert collect_sorted_rows(tables["player_stats"].select("season").distinct()) == [
        (2024,)
    ]


def test_union_of_valid_and_quarantined_snaps_equals_input(spark, datasets, namespace):
    feeds = Feeds(spark, datasets["awkward"])
    valid_df, quarantined_df = analysis.quarantine_snaps(feeds, namespace)
    assert_same_rows(valid_df.unionByName(quarantined_df.drop("reason")), feeds.snaps())


def test_malformed_projections_are_quarantined_with_raw_text(spark, datasets, tmp_path):
    analysis.parse_projections(
        Feeds(spark, datasets["awkward"]), str(tmp_path / "aside")
    )
    malformed_sql = "SELECT * FROM projections WHERE if(json_valid(stats), json_type(stats), '') <> 'OBJECT'"
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "aside")),
        run_sql(malformed_sql, datasets["awkward"]),
    )


def delivery(spark, *stat_lines):
    """Build a batch of week 1 stat lines from (player, season, load hour, targets) tuples."""
    rows = [
        {"player_id": p, "season": s, "week": 1, "loaded_at": at(hour), "targets": t}
        for p, s, hour, t in stat_lines
    ]
    return spark.createDataFrame(build_feed_table("weekly_stats", rows))


def read_current_targets(namespace):
    return collect_sorted_rows(
        namespace.read(incremental.CURRENT_LINES).select(
            "player_id", "season", "targets"
        )
    )


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_keeps_latest_records_regardless_of_batch_order(spark, namespace, order):
    batches = [
        delivery(
            spark,
            ("a", 2024, 1, 5),
            ("a", 2025, 1, 6),
            ("a", 2025, 1, 6),
            (None, 2025, 1, 9),
        ),
        delivery(spark, ("a", 2025, 2, None), ("b", 2025, 2, 7)),
    ]
    for index in order:
        incremental.merge_weekly_lines(namespace, batches[index])
    assert incremental.merge_weekly_lines(namespace, batches[0]) == []
    assert read_current_targets(namespace) == [
        ("a", 2024, 5),
        ("a", 2025, None),
        ("b", 2025, 7),
    ]
    assert collect_sorted_rows(
        namespace.read(incremental.LINES_QUARANTINE).select("targets")
    ) == [(9,)]


def test_merge_crash_during_partition_overwrite_loses_no_data(
    spark, namespace, monkeypatch
):
    incremental.merge_weekly_lines(
        namespace, delivery(spark, ("a", 2024, 1, 5), ("a", 2025, 1, 6))
    )

    def clear_partition_and_crash(self, name, *_):
        self.clear(name, {"season": 2025, "week": 1})
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Namespace, "replace_partitions", clear_partition_and_crash)
        incremental.merge_weekly_lines(namespace, delivery(spark, ("b", 2025, 2, 7)))

    restarted = Namespace(spark, f"{namespace.name}_again", namespace.create())
    assert incremental.merge_weekly_lines(
        restarted, delivery(spark, ("c", 2023, 3, 8))
    ) == [2023, 2025]
    assert read_current_targets(restarted) == [
        ("a", 2024, 5),
        ("a", 2025, 6),
        ("b", 2025, 7),
        ("c", 2023, 8),
    ]


def test_correction_does_not_rewrite_other_week_partitions(spark, namespace):
    first_week = delivery(spark, ("a", 2025, 1, 5))
    incremental.merge_weekly_lines(
        namespace, first_week.union(first_week.withColumn("week", lit(2)))
    )
    files_before = set(namespace.read(incremental.CURRENT_LINES).inputFiles())
    incremental.merge_weekly_lines(namespace, delivery(spark, ("a", 2025, 2, 6)))
    (unchanged_file,) = files_before & set(
        namespace.read(incremental.CURRENT_LINES).inputFiles()
    )
    assert "week=2" in unchanged_file and read_current_targets(namespace) == [
        ("a", 2025, 5),
        ("a", 2025, 6),
    ]


def test_evolved_schema_is_preserved_after_merging_narrower_batch_in_new_catalog(
    spark, namespace
):
    incremental.merge_weekly_lines(namespace, delivery(spark, ("a", 2025, 1, 5)))
    incremental.merge_weekly_lines(
        namespace, delivery(spark, ("b", 2025, 2, 6)).withColumn("drops", lit(1))
    )
    restarted = Namespace(spark, f"{namespace.name}_again", namespace.create())
    incremental.merge_weekly_lines(
        restarted, delivery(spark, ("c", 2025, 3, 7), (None, 2025, 3, 8))
    )
    stat_lines = restarted.read(incremental.CURRENT_LINES).select("player_id", "drops")
    assert collect_sorted_rows(stat_lines) == [("a", None), ("b", 1), ("c", None)]


def test_pregame_form_is_point_in_time_correct(spark, tmp_path, namespace):
    base_row = {"player_id": "a", "season": 2025, "team": "AAA", "position": "RB"}
    versions = [(1, 100, 10), (1, 50, 250), (2, 30, 300), (3, 0, 400), (4, 0, 500)]
    kickoffs = [(1, 0), (2, 200), (3, 300)]
    root = write_feeds(
        tmp_path,
        weekly_stats=[
            base_row | {"week": w, "rushing_yards": yards, "loaded_at": at(hour)}
            for w, yards, hour in versions
        ],
        plays=[
            {"season": 2025, "week": week, "defteam": "AAA", "play_time": at(hour)}
            for week, hour in kickoffs
        ],
    )
    form = analysis.refresh_pregame_form(Feeds(spark, root), namespace)
    expected = [
        (1, 5.0, 0, None),
        (2, 3.0, 1, 10.0),
        (3, 0.0, 1, 5.0),
        (4, 0.0, 0, None),
    ]
    assert (
        collect_sorted_rows(
            form.select("week", "league_points", "career_weeks", "recent_points")
        )
        == expected
    )


def build_route_feeds(spark, data_dir, snap_shares):
    """Build feeds for one receiver from (season, snap share, load hour) tuples, with 60 team dropbacks per season."""
    game = {"week": 1, "game_id": "g", "loaded_at": at(0)}
    season_rows = [
        game | {"season": season} for season in {season for season, *_ in snap_shares}
    ]
    snap = game | {"team": "AAA", "pfr_player_id": "P", "position": "WR"}
    root = write_feeds(
        data_dir,
        plays=[row | {"posteam": "AAA", "sack": 1} for row in season_rows] * 60,
        game_snaps=[
            snap | {"season": s, "offense_pct": share, "loaded_at": at(hour)}
            for s, share, hour in snap_shares
        ],
        weekly_stats=[row | {"player_id": "G"} for row in season_rows],
        player_master=[{"gsis_id": "G", "pfr_id": "P"}],
    )
    return Feeds(spark, root)


def test_rebuilds_only_changed_seasons_even_after_crash(
    spark, tmp_path, namespace, monkeypatch
):
    initial_shares = [(season, 1.0, 0) for season in (2022, 2023, 2024, 2025)]
    initial_feeds = build_route_feeds(spark, tmp_path / "first", initial_shares)
    assert incremental.rebuild_changed_seasons(initial_feeds, namespace) == [
        2022,
        2023,
        2024,
        2025,
    ]
    unchanged_files = {
        path
        for path in namespace.read("yprr_proxy").inputFiles()
        if "season=2023" in path
    }

    # 2022 is removed from the source, 2024 falls below the route minimum and 2025 gains routes.
    updated_feeds = build_route_feeds(
        spark,
        tmp_path / "second",
        [*initial_shares[1:], (2024, -0.5, 9), (2025, 0.5, 9)],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Namespace, "clear", stop)
        incremental.rebuild_changed_seasons(updated_feeds, namespace)
    assert incremental.rebuild_changed_seasons(updated_feeds, namespace) == [
        2022,
        2024,
        2025,
    ]
    assert incremental.rebuild_changed_seasons(updated_feeds, namespace) == []

    yprr_df = namespace.read("yprr_proxy")
    assert collect_sorted_rows(yprr_df.select("season", "routes_est")) == [
        (2023, 60.0),
        (2025, 90.0),
    ]
    assert unchanged_files and unchanged_files <= set(yprr_df.inputFiles())
    assert namespace.description("yprr_proxy") == YPRR_DESCRIPTION


def test_incremental_rebuild_reprocesses_all_seasons_after_full_refresh(
    spark, tmp_path, namespace
):
    feeds = build_route_feeds(spark, tmp_path, [(2024, 1.0, 0), (2025, 1.0, 0)])
    incremental.rebuild_changed_seasons(feeds, namespace)
    refresh_yprr(feeds, namespace, [2025])
    assert incremental.rebuild_changed_seasons(feeds, namespace) == [2024, 2025]
    assert_same_rows(
        namespace.read("yprr_proxy").select(*YPRR_COLUMNS),
        refresh_yprr(feeds, namespace, dry_run=True),
    )
