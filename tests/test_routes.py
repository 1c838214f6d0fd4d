import numpy as np
import pytest

from hashmark import Feeds, refresh_yprr
from hashmark.definitions import get_definition
from hashmark.plans.routes import queries
from hashmark.session import session_settings
from tests.support import FORCE_SHUFFLE_CONF, run_sql, collect_sorted_rows, write_feeds


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Feeds for one hand-calculated season: AAA has 40 and 30 dropbacks in weeks 1 and 2; BBB has 50 in week 3."""
    flags = [(1, 0)] * 36 + [(None, 1), (1, 1)] * 2 + [(0, 0)] * 5 + [(None, None)]
    plays = (
        [(1, "AAA", *pair) for pair in flags]
        + [(2, "AAA", 1, 0)] * 30
        + [(3, "BBB", 1, 0)] * 50
    )
    players = {
        "a": (
            "WR",
            [(1, "AAA", 1.0), (2, "AAA", 0.5), (4, "AAA", 1.0)],
            [(8, 80), (3, 30)],
        ),
        "b": (
            "TE",
            [(1, "AAA", 0.75), (2, "AAA", 0.75), (3, "BBB", 1.0)],
            [(4, 40), (6, 60)],
        ),
        "c": ("RB", [(1, "AAA", 0.25)], [(1, 5)]),
        "d": ("WR", [(3, "BBB", 1.0)], [(None, None)]),
        "e": ("WR", [(3, "BBB", 1.0)], []),
        "q": ("QB", [(3, "BBB", 1.0)], [(1, 9)]),
        "x": ("WR", [(3, "BBB", 1.0)], [(1, 9)]),
        "z": ("WR", [(3, "BBB", None)], [(1, 9)]),
    }
    feeds_dir = write_feeds(
        tmp_path_factory.mktemp("routes"),
        plays=[
            {
                "season": 2024,
                "week": week,
                "game_id": f"g{week}",
                "posteam": team,
                "pass_attempt": attempt,
                "sack": sack,
            }
            for week, team, attempt, sack in plays
        ],
        game_snaps=[
            {
                "season": 2024,
                "week": week,
                "game_id": f"g{week}",
                "team": team,
                "offense_pct": snap_share,
            }
            | {"pfr_player_id": f"P{name}", "player": name, "position": position}
            for name, (position, snaps, _) in players.items()
            for week, team, snap_share in snaps
        ],
        weekly_stats=[
            {
                "season": 2024,
                "player_id": f"G{name}",
                "targets": targets,
                "receiving_yards": yards,
            }
            for name, (*_, stat_lines) in players.items()
            for targets, yards in stat_lines
        ],
        player_master=[
            {"gsis_id": f"G{name}", "pfr_id": f"P{name}"}
            for name in players
            if name != "x"
        ],
    )
    return Feeds(spark, feeds_dir)


def test_refresh_yprr_returns_expected_rows_in_order(feeds, namespace):
    assert [tuple(row) for row in refresh_yprr(feeds, namespace).collect()] == [
        (2024, "Ga", "a", "WR", "AAA", 2, 55.0, 11, 110, 2.0, 0.2),
        (2024, "Gb", "b", "TE", "BBB", 1, 50.0, 10, 100, 2.0, 0.2),
        (2024, "Gb", "b", "TE", "AAA", 2, 52.0, 10, 100, 1.923, 0.192),
        (2024, "Gd", "d", "WR", "BBB", 1, 50.0, 0, 0, 0.0, 0.0),
    ]
    assert "not charted routes" in namespace.description("yprr_proxy")


def test_out_of_range_snap_share_is_not_clamped(spark, tmp_path):
    game = {"season": 2024, "week": 1, "game_id": "g"}
    feeds_dir = write_feeds(
        tmp_path,
        plays=[game | {"posteam": "AAA", "sack": 1}] * 3,
        game_snaps=[
            game
            | {
                "team": "AAA",
                "pfr_player_id": "P",
                "position": "WR",
                "offense_pct": 1e12,
            }
        ],
        player_master=[{"gsis_id": "G", "pfr_id": "P"}],
    )
    assert queries.routes_run(spark, feeds_dir).first().routes_est == 3e12


def test_rates_without_routes_are_null(feeds, namespace):
    yprr_df = refresh_yprr(feeds, namespace, min_routes=0, dry_run=True).where(
        "player IN ('c', 'z')"
    )
    assert collect_sorted_rows(yprr_df.select("player", "routes_est", "yprr_est")) == [
        ("c", 10.0, 0.5),
        ("z", 0.0, None),
    ]


@pytest.mark.parametrize(
    ("seasons", "count"), [(None, 4), ([], 4), ([2024], 4), ([2023], 0)]
)
def test_season_filter_uses_defaults_when_none_or_empty(
    feeds, namespace, seasons, count
):
    assert refresh_yprr(feeds, namespace, seasons, dry_run=True).count() == count


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_yprr_intervals_match_reference_bootstrap_and_are_deterministic(
    spark, datasets, dataset
):
    weekly_routes = (
        run_sql(get_definition("weekly_routes"), datasets[dataset])
        .to_pandas()
        .query("routes > 0")
    )
    samples = {
        key: rows
        for key, rows in weekly_routes.groupby(["gsis_id", "season"])
        if len(rows) >= 3 and round(rows.routes.sum(), 6) >= 50
    }
    intervals = collect_sorted_rows(queries.yprr_intervals(spark, datasets[dataset]))
    assert {row[:2] for row in intervals} == set(samples)

    rng, num_matches = np.random.default_rng(0), 0
    for player, season, num_weeks, yprr, low, high in intervals:
        yards, routes = (
            samples[player, season][["receiving_yards", "routes"]].to_numpy().T
        )
        assert (num_weeks, yprr) == (
            len(yards),
            pytest.approx(yards.sum() / routes.sum()),
        )
        indices = rng.integers(num_weeks, size=(20_000, num_weeks))
        bounds = np.quantile(
            yards[indices].sum(1) / routes[indices].sum(1), [0.02, 0.08, 0.92, 0.98]
        )
        num_matches += (
            bounds[0] - 1e-9 <= low <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= high <= bounds[3] + 1e-9
        )
    assert num_matches >= 0.99 * len(intervals)

    with session_settings(spark, FORCE_SHUFFLE_CONF):
        assert (
            collect_sorted_rows(queries.yprr_intervals(spark, datasets[dataset]))
            == intervals
        )
