import json
import shutil

from hashmark import Namespace
from hashmark.cli import main
from hashmark.query_index import all_queries
from tests.support import collect_sorted_rows


def test_list_prints_one_line_description_per_query(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert all(query.__doc__ for query in all_queries().values())


def test_verify_discovers_refreshed_tables_in_new_namespace(
    spark, datasets, tmp_path, capsys
):
    location_args = ["--location", str(tmp_path)]
    for command in ("refresh", "rebuild"):
        main(
            [
                command,
                "--feeds",
                datasets["awkward"],
                "--namespace",
                "cli_refresh",
                *location_args,
            ]
        )
    (tmp_path / "no_table").mkdir()
    capsys.readouterr()
    main(["verify", "--namespace", "cli_verify", *location_args])
    assert "yprr_proxy" in capsys.readouterr().out
    assert collect_sorted_rows(
        Namespace(spark, "cli_verify").row_counts()
    ) == collect_sorted_rows(Namespace(spark, "cli_refresh").row_counts())


def test_auction_loads_league_rules_from_file(spark, datasets, tmp_path):
    rules_path = tmp_path / "league.json"
    rules_path.write_text(
        json.dumps({"top_n": 10, "budget": 200, "demand": {"QB": 5, "TE": 5}})
    )
    main(
        [
            "auction",
            "--feeds",
            datasets["awkward"],
            "--namespace",
            "cli_auction",
            "--league",
            str(rules_path),
        ]
    )
    prices_df = Namespace(spark, "cli_auction").read("player_auction_values")
    assert collect_sorted_rows(
        prices_df.where("rank <= 10").selectExpr("sum(auction_value)")
    ) == [(200,)]
    assert collect_sorted_rows(prices_df.select("position").distinct()) == [
        ("QB",),
        ("TE",),
    ]


def test_query_writes_results_to_output_directory(spark, datasets, tmp_path):
    main(
        [
            "query",
            "replacement_levels",
            "--feeds",
            datasets["awkward"],
            "--output",
            str(tmp_path / "levels"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "levels")).count() == 4


def test_stream_processes_available_files_and_terminates(spark, datasets, tmp_path):
    (tmp_path / "game_snaps").mkdir()
    shutil.copy(f"{datasets['awkward']}/game_snaps.parquet", tmp_path / "game_snaps")
    main(
        [
            "stream",
            "snap-counts",
            "--feeds",
            datasets["awkward"],
            "--inbox",
            str(tmp_path),
            "--namespace",
            "cli_live",
        ]
    )
    assert Namespace(spark, "cli_live").read("live_snap_counts").count() > 0


def test_land_ingest_and_auction_end_to_end(spark, datasets, tmp_path):
    feeds_dir = str(tmp_path / "feeds")
    players_path = tmp_path / "players.json"
    stat_lines_path = tmp_path / "lines.json"
    main(["land", feeds_dir, "--feeds", datasets["awkward"], "--seasons", "2025"])
    players_path.write_text(
        json.dumps({key: {"position": "WR", "gsis_id": f"G{key}"} for key in "78"})
    )
    for season, receptions in ((2026, 90), (2025, 10)):
        stat_lines_path.write_text(
            json.dumps(
                {
                    "7": {"rec": receptions, "pts_std": 1},
                    "8": {"rec": "50", "pts_std": 1},
                }
            )
        )
        main(
            [
                "ingest",
                str(players_path),
                str(stat_lines_path),
                "--feeds",
                feeds_dir,
                "--season",
                str(season),
            ]
        )
    main(["auction", "--feeds", feeds_dir, "--namespace", "cli_ingested"])
    prices_df = Namespace(spark, "cli_ingested").read("player_auction_values")
    assert collect_sorted_rows(prices_df.select("player_id", "auction_value")) == [
        ("G7", 2999),
        ("G8", 1),
    ]


def test_train_saves_model_and_predictions(spark, datasets, tmp_path):
    main(
        [
            "train",
            "season-points",
            str(tmp_path / "model"),
            "--feeds",
            datasets["tiny"],
            "--namespace",
            "cli_models",
        ]
    )
    assert Namespace(spark, "cli_models").read("predicted_season_points").count() > 0
    assert {"metadata", "evaluation"} <= {
        path.name for path in (tmp_path / "model").iterdir()
    }
