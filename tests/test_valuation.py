import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from hashmark import Feeds, League, refresh_auction_values
from hashmark.definitions import get_definition
from hashmark.jobs.analysis import UNPRICED_LEAGUES, refresh_league_prices
from hashmark.plans.valuation import leagues, projections, queries
from hashmark.plans.valuation.prices import ZeroValuePoolError
from tests.support import (
    assert_same_rows,
    at,
    run_sql,
    collect_sorted_rows,
    write_feeds,
)


def projected(spark, feeds_dir, players):
    """Write and return feeds with one projection per (position, age, stats) tuple."""
    directory = [
        {"sleeper_id": str(n), "position": pos, "age": age}
        for n, (pos, age, _) in enumerate(players)
    ]
    projection_rows = [
        {
            "sleeper_id": str(n),
            "season": 2026,
            "season_type": "regular",
            "stats": json.dumps(stats | {"pts_std": None}),
        }
        for n, (*_, stats) in enumerate(players)
    ]
    return Feeds(
        spark,
        write_feeds(feeds_dir, player_directory=directory, projections=projection_rows),
    )


def test_scoring_rules(spark, tmp_path):
    passing = {"pass_yd": 4000, "pass_td": 30, "pass_int": 10, "pass_2pt": 1}
    receiving = {"rec": 81, "rec_yd": 1100, "rec_td": 8, "rec_2pt": 1}
    cases = [
        (
            "QB",
            passing | {"rush_yd": 300, "rush_td": 3, "rec": 2, "fum_lost": 2},
            306.0,
        ),
        ("TE", receiving, 241.0),
        (
            "RB",
            {
                "rush_yd": 1000,
                "rush_td": 8,
                "rush_2pt": 1,
                "rec": 40,
                "rec_yd": 300,
                "rec_td": 2,
            },
            212.0,
        ),
        ("WR", receiving, 200.5),
        ("WR", {"rec": None, "rec_yd": "25"}, 2.5),
        ("WR", {"rec": 0.3}, 0.1),
        ("WR", {"rec": 0.09}, None),
        ("WR", {"fum_lost": 1}, None),
        ("K", receiving, None),
    ]
    feeds = projected(
        spark, tmp_path, [(position, None, stats) for position, stats, _ in cases]
    )
    scored_rows = queries.projection_table(spark, feeds.root).collect()
    assert [(row.position, row.proj_pts) for row in scored_rows] == [
        (p, points) for p, _, points in cases if points
    ]


def test_small_league_matches_hand_calculated_values(spark, tmp_path, namespace):
    players = [
        ("QB", 27, 306.0, 47, "TIER 2", "QB1 · 306 proj pts"),
        ("RB", 23, 210.0, 42, "TIER 2", "RB1 · 210 proj pts"),
        ("WR", 28, 200.5, 9, "TIER 4", "WR1 · 200 proj pts"),
        ("TE", 25, 241.0, 1, "TIER 6", "TE1 · 241 proj pts"),
        ("QB", 31, 250.0, 1, "TIER 6", "QB2 · 250 proj pts"),
        ("WR", 27, 180.0, 1, "TIER 6", "WR2 · 180 proj pts"),
        ("RB", 29, 150.0, 1, "TIER 6", "RB2 · 150 proj pts"),
        ("QB", None, 100.0, 1, "TIER 6", "QB3 · 100 proj pts"),
    ]
    feeds = projected(
        spark,
        tmp_path,
        [(p, age, {"rush_2pt": points / 2}) for p, age, points, *_ in players],
    )
    league = League(demand={"QB": 2, "RB": 2, "WR": 2, "TE": 2}, top_n=5, budget=100)
    rows = (
        refresh_auction_values(feeds, namespace, league=league, as_of=at(5))
        .toArrow()
        .to_pylist()
    )
    assert [
        (row["auction_value"], row["tier"], row["ranking_note"]) for row in rows
    ] == [p[3:] for p in players]
    assert [(row["rank"], row["player_id"]) for row in rows] == [
        (n + 1, f"SL_{n}") for n in range(len(players))
    ]
    assert {row["created_at"] for row in rows} == {at(5)}


@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_auction_values_match_sql_definition(spark, datasets, namespace, dataset):
    auction_df = refresh_auction_values(Feeds(spark, datasets[dataset]), namespace)
    assert_same_rows(
        auction_df.drop("created_at"),
        run_sql(get_definition("auction_sheet"), datasets[dataset]),
    )
    timestamps = collect_sorted_rows(auction_df.select("created_at").distinct())
    assert len(timestamps) == (dataset != "empty")
    assert all(
        abs(datetime.now(UTC) - created_at) < timedelta(minutes=10)
        for (created_at,) in timestamps
    )


def test_zero_value_pool_raises_and_preserves_existing_table(
    spark, datasets, tmp_path, namespace
):
    original_rows = collect_sorted_rows(
        refresh_auction_values(Feeds(spark, datasets["awkward"]), namespace)
    )
    with pytest.raises(ZeroValuePoolError, match="no value over replacement"):
        refresh_auction_values(
            projected(spark, tmp_path, [("WR", 25, {"rec": 10})] * 3), namespace
        )
    assert collect_sorted_rows(namespace.read("player_auction_values")) == original_rows


def test_each_league_allocates_full_budget_or_is_reported_as_unpriced(
    spark, datasets, namespace
):
    prices = refresh_league_prices(Feeds(spark, datasets["awkward"]), namespace)
    assert collect_sorted_rows(prices.groupBy("league_id").sum("auction_value")) == [
        (0, 200),
        (1, 5000),
        (2, 10),
    ]
    assert collect_sorted_rows(namespace.read(UNPRICED_LEAGUES)) == [
        (3, "demand below 1"),
        (4, "pool has no value"),
    ]


def test_league_with_max_int_top_n_does_not_affect_other_leagues(spark, datasets):
    feeds = Feeds(spark, datasets["awkward"])
    forecasts = projections.join_player_details(
        projections.extract_forecasts(feeds.projections(2026)), feeds.directory()
    )
    rules = feeds.league_rules()
    max_top_n_rules = rules.where("league_id = 0").withColumns(
        {"league_id": lit(99), "top_n": lit(2**31 - 1)}
    )
    prices = leagues.price_leagues(forecasts, rules.union(max_top_n_rules))
    assert_same_rows(
        prices.where("league_id < 99"),
        run_sql(get_definition("league_auction_values"), feeds.root),
    )
    assert collect_sorted_rows(
        prices.where("league_id = 99").selectExpr("sum(auction_value)")
    ) == [(200,)]
