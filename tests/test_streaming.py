"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct

from hashmark import Feeds, League, Namespace
from hashmark.plans.curated.tables import snap_counts
from hashmark.plans.identity.resolution import build_crosswalk, with_canonical_id
from hashmark.plans.plays.players import aggregate_game_points, score_plays
from hashmark.plans.routes.estimate import select_dropback_plays
from hashmark.plans.routes.queries import routes_run
from hashmark.plans.valuation.queries import auction_prices
from hashmark.plans.weekly.ranks import leaders
from hashmark.streaming import plays, rankings, sinks, snaps
from hashmark.streaming.inbox import Inbox
from tests.support import (
    assert_same_rows,
    at,
    build_feed_table,
    table,
    collect_sorted_rows,
)


def distinct_dropbacks(feeds):
    team_games = (
        select_dropback_plays(feeds.plays(), "play_id")
        .dropna()
        .groupBy("season", "week", "game_id", "team")
    )
    return team_games.agg(count_distinct("play_id").alias("team_dropbacks"))


# Output table -> (start function, streaming feeds, static table readers, batch equivalent).
STREAMS = {
    plays.DROPBACKS_TABLE: (
        plays.start_team_dropbacks,
        ["plays"],
        [],
        distinct_dropbacks,
    ),
    plays.POINTS_TABLE: (
        plays.start_live_points,
        ["plays"],
        [],
        lambda f: aggregate_game_points(score_plays(f.plays())),
    ),
    snaps.SNAPS_TABLE: (
        snaps.start_snap_counts,
        ["game_snaps"],
        [Feeds.registry],
        lambda f: with_canonical_id(
            snap_counts(f.snaps()), build_crosswalk(f.registry())
        ),
    ),
    snaps.ROUTES_TABLE: (
        snaps.start_routes_run,
        ["plays", "game_snaps"],
        [Feeds.registry],
        lambda f: routes_run(f.spark, f.root),
    ),
    rankings.LEADERS_TABLE: (
        rankings.start_weekly_leaders,
        ["weekly_stats"],
        [],
        lambda f: leaders(f.weekly_stats()),
    ),
    rankings.PRICES_TABLE: (
        rankings.start_auction_prices,
        ["projections"],
        [Feeds.directory],
        lambda f: auction_prices(f.spark, f.root).drop("vor_adj", "base_price"),
    ),
}


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def frequent_merges(monkeypatch):
    monkeypatch.setattr(sinks, "MERGE_FACTOR", 2)


def write_input_batch(source, feed, rows):
    feed_dir = Path(source.root) / feed
    feed_dir.mkdir(parents=True, exist_ok=True)
    rows = build_feed_table(feed, rows) if isinstance(rows, list) else rows
    pq.write_table(rows, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def await_queries(queries):
    for query in queries:
        query.awaitTermination()


def delete_checkpoint_commit(namespace, batch_id):
    """Delete a batch's commit files to simulate a crash between the sink write and the checkpoint commit."""
    commits = list(
        Path(urlparse(namespace.path("_checkpoints")).path).glob(
            f"*/commits/*{batch_id}*"
        )
    )
    assert commits
    for path in commits:
        path.unlink()


@pytest.mark.parametrize("name", STREAMS)
def test_matches_batch_after_reorder_replay_and_catalog_loss(
    spark, datasets, inbox, namespace, frequent_merges, name
):
    start_stream, streaming_feeds, static_readers, batch_query = STREAMS[name]
    feeds = Feeds(spark, datasets["awkward"])
    rng = random.Random(8)
    tables = {
        feed: pq.read_table(f"{feeds.root}/{feed}.parquet") for feed in streaming_feeds
    }
    batch_ids = {
        feed: rng.choices(range(3), k=len(rows)) for feed, rows in tables.items()
    }
    for batch_id in range(3):
        for feed, rows in tables.items():
            write_input_batch(
                inbox,
                feed,
                rows.filter(
                    [assigned_id == batch_id for assigned_id in batch_ids[feed]]
                ),
            )
        await_queries(
            start_stream(inbox, namespace, *(read(feeds) for read in static_readers))
        )
        if batch_id == 1:
            delete_checkpoint_commit(namespace, batch_id)
            namespace = Namespace(spark, f"{namespace.name}_again", namespace.create())
    assert_same_rows(namespace.read(name), batch_query(feeds))


def test_running_stream_deduplicates_redelivered_plays(spark, tmp_path, namespace):
    source = Inbox(
        spark,
        str(tmp_path),
        interval="100 milliseconds",
        files_per_batch=1,
        state_partitions=2,
    )
    play = {"season": 2025, "week": 1, "game_id": "g", "posteam": "AAA", "sack": 1}
    for play_ids in ([1, 2, 2], [2, 90_000]):
        write_input_batch(
            source, "plays", [play | {"play_id": play_id} for play_id in play_ids]
        )
    (query,) = plays.start_team_dropbacks(source, namespace)
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and query.lastProgress.stateOperators[0].numShufflePartitions == 2
        )
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
        assert collect_sorted_rows(namespace.read(plays.DROPBACKS_TABLE)) == [
            (2025, 1, "g", "AAA", 3)
        ]
    finally:
        query.stop()


def test_play_correction_retracts_previous_points(inbox, namespace):
    play = {
        "game_id": "g",
        "play_id": 1,
        "passer_player_id": "Q",
        "complete_pass": 1,
        "yards_gained": 25,
    }
    write_input_batch(
        inbox,
        "plays",
        [play | {"receiver_player_id": "A", "touchdown": 1, "loaded_at": at(1)}],
    )
    await_queries(plays.start_live_points(inbox, namespace))
    assert collect_sorted_rows(namespace.read(plays.POINTS_TABLE)) == [
        ("g", "A", 1, 9.0),
        ("g", "Q", 1, 5.0),
    ]

    write_input_batch(
        inbox,
        "plays",
        [
            play | {"receiver_player_id": "B", "loaded_at": at(3)},
            play | {"loaded_at": at(2)},
        ],
    )
    await_queries(plays.start_live_points(inbox, namespace))
    assert collect_sorted_rows(namespace.read(plays.POINTS_TABLE)) == [
        ("g", "B", 1, 3.0),
        ("g", "Q", 1, 1.0),
    ]

    write_input_batch(
        inbox, "plays", [{"game_id": "g", "play_id": 1, "loaded_at": at(4)}]
    )
    await_queries(plays.start_live_points(inbox, namespace))
    assert collect_sorted_rows(namespace.read(plays.POINTS_TABLE)) == []


def test_partially_written_batch_is_not_visible_until_retried(
    inbox, namespace, monkeypatch
):
    def make_stats(player, points, hour):
        defaults = {"season": 2025, "week": 1, "position": "QB"}
        return defaults | {
            "player_id": player,
            "fantasy_points_ppr": points,
            "loaded_at": at(hour),
        }

    def run_stream():
        await_queries(
            rankings.start_weekly_leaders(inbox, namespace, League(demand={"QB": 1}))
        )

    def read_leaders():
        return collect_sorted_rows(
            namespace.read(rankings.LEADERS_TABLE).select("player_id")
        )

    write_input_batch(
        inbox,
        "weekly_stats",
        [make_stats("a", 20.0, 1), make_stats("b", 10.0, 1), make_stats("c", 10.0, 1)],
    )
    run_stream()
    write_input_batch(inbox, "weekly_stats", [make_stats("a", 5.0, 2)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Namespace, "add_partition", None)
        run_stream()
    assert read_leaders() == [("a",)]
    run_stream()
    assert read_leaders() == [("b",), ("c",)]


def test_windows_count_late_plays_and_route_them_to_late_table(inbox, namespace):
    def make_play(play_id, event_hour, load_hour):
        timestamps = {
            "play_time": None if event_hour is None else at(event_hour),
            "loaded_at": at(load_hour),
        }
        return {
            "game_id": "g",
            "play_id": play_id,
            "posteam": "AAA",
            "sack": play_id % 2,
        } | timestamps

    write_input_batch(
        inbox,
        "plays",
        [make_play(1, 500, 500), make_play(2, 0, 1), make_play(3, None, 1)],
    )
    await_queries(plays.start_play_windows(inbox, namespace))
    delete_checkpoint_commit(namespace, 0)
    write_input_batch(
        inbox,
        "plays",
        [make_play(5, 0.2, 1), make_play(7, 0.2, 1.21), make_play(9, 0.25, 1)],
    )
    await_queries(plays.start_play_windows(inbox, namespace))

    expected_windows = [
        (at(0), "AAA", 2, 1, 1),
        (at(0.25), "AAA", 1, 1, 0),
        (at(500), "AAA", 1, 1, 0),
    ]
    assert collect_sorted_rows(namespace.read(plays.WINDOWS_TABLE)) == expected_windows
    assert collect_sorted_rows(
        namespace.read(plays.LATE_PLAYS_TABLE).select("play_id")
    ) == [(3,), (7,)]


def test_prices_are_not_emitted_until_pool_has_value(spark, inbox, namespace):
    directory = build_feed_table(
        "player_directory",
        [{"sleeper_id": player, "position": "WR"} for player in "abc"],
    )

    def run_batch(**stats):
        season = {"season": 2026, "season_type": "regular"}
        write_input_batch(
            inbox,
            "projections",
            [
                season | {"sleeper_id": key, "stats": text}
                for key, text in stats.items()
            ],
        )
        await_queries(
            rankings.start_auction_prices(
                inbox, namespace, spark.createDataFrame(directory)
            )
        )
        return collect_sorted_rows(
            namespace.read(rankings.PRICES_TABLE).select("sleeper_id", "auction_value")
        )

    # The second JSON payload is intentionally truncated.
    assert run_batch(a='{"rec": 10, "pts_std": 1}', b='{"rec": 9') == []
    assert run_batch(c='{"rec": 20, "pts_std": 1}') == [("a", 1), ("c", 2999)]
    assert run_batch(a='{"rec": 30, "pts_std": 1}') == [("a", 2999), ("c", 1)]


def test_snap_rows_are_appended_with_canonical_ids(spark, inbox, namespace):
    registry = spark.createDataFrame(
        build_feed_table(
            "player_master", [{"gsis_id": g, "pfr_id": "P"} for g in ("G2", "G1")]
        )
    )
    for rows in ([("P", "WR"), ("P", "K")], [("P", "WR"), ("stranger", "TE")]):
        write_input_batch(
            inbox,
            "game_snaps",
            [
                {"pfr_player_id": player, "position": position}
                for player, position in rows
            ],
        )
        await_queries(snaps.start_snap_counts(inbox, namespace, registry))
    result_df = namespace.read(snaps.SNAPS_TABLE).select("pfr_player_id", "gsis_id")
    assert collect_sorted_rows(result_df) == [
        ("P", "G1"),
        ("P", "G1"),
        ("stranger", None),
    ]


def test_routes_require_both_feeds_and_update_on_late_plays(spark, inbox, namespace):
    registry = spark.createDataFrame(
        build_feed_table("player_master", [{"gsis_id": "G", "pfr_id": "P"}])
    )
    game = {"season": 2025, "week": 1, "game_id": "g"}

    def run_batch(num_dropbacks, snap_rows):
        write_input_batch(
            inbox, "plays", [game | {"posteam": "AAA", "sack": 1}] * num_dropbacks
        )
        write_input_batch(inbox, "game_snaps", snap_rows)
        await_queries(snaps.start_routes_run(inbox, namespace, registry))
        return collect_sorted_rows(
            namespace.read(snaps.ROUTES_TABLE).select("gsis_id", "routes_est", "games")
        )

    assert (
        run_batch(
            0,
            [
                game
                | {
                    "team": "AAA",
                    "pfr_player_id": "P",
                    "position": "WR",
                    "offense_pct": 0.75,
                }
            ],
        )
        == []
    )
    assert run_batch(20, []) == [("G", 15.0, 1)]
    assert run_batch(10, []) == [("G", 22.0, 1)]


def test_batch_log_returns_only_incoming_keys_and_deletes_compacted_segments(
    spark, tmp_path, frequent_merges
):
    log = sinks.BatchLog(
        Namespace(spark, "segments", str(tmp_path)), "log", ["key"], lambda df: df
    )
    for batch_id in range(6):
        affected_keys, history_df = log.append_and_recall(
            table(spark, "key int", [(batch_id % 3,)]), batch_id
        )
        assert (
            collect_sorted_rows(affected_keys) == [(batch_id % 3,)]
            and history_df.count() == 1 + batch_id // 3
        )
    assert sorted(path.name for path in (tmp_path / "log").iterdir()) == [
        "segment=3",
        "segment=4",
        "segment=5",
    ]


def test_active_segment_count_grows_logarithmically():
    assert sinks.get_active_segments(-1) == []
    assert sinks.get_active_segments(9) == [9, 8, 7]
    assert sinks.get_active_segments(72) == [72, 71, 63]
    assert (
        max(len(sinks.get_active_segments(batch_id)) for batch_id in range(8**4))
        == 7 * 4
    )


def test_upserts_are_preserved_across_multilevel_compaction(
    spark, namespace, frequent_merges
):
    target, rng, expected = (
        sinks.UpsertTable(namespace, "t", ["key"], {"key": "int", "n": "int"}),
        random.Random(9),
        {},
    )
    assert collect_sorted_rows(namespace.read("t")) == []
    for batch_id in range(9):
        changes = {
            key: [(key, batch_id)] * rng.randrange(3) for key in rng.sample(range(6), 2)
        }
        updates_df = table(
            spark,
            "key int, n int",
            [row for group in changes.values() for row in group],
        )
        target.upsert(updates_df, batch_id, table(spark, "key int", zip(changes)))
        expected |= changes
        assert collect_sorted_rows(namespace.read("t")) == sorted(
            row for group in expected.values() for row in group
        )
