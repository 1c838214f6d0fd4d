"""Validate solver-based and sketch-based estimates against exact computations."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from hashmark.definitions import expand_dependencies
from hashmark.jobs.queries import approx_distinct_receivers
from hashmark.plans.plays import queries, teams
from hashmark.plans.weekly.queries import approx_points_quantiles
from tests.brute_force import fit_ridge_effects
from tests.support import assert_same_rows, run_sql, collect_sorted_rows

parametrize_datasets = pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])


def group_sql_results(sql, data_dir, num_key_columns):
    groups = defaultdict(list)
    for row in collect_sorted_rows(run_sql(expand_dependencies(sql), data_dir)):
        groups[row[:num_key_columns]].append(row[num_key_columns:])
    return groups


@parametrize_datasets
def test_passing_ratings_match_ridge_regression(spark, datasets, dataset):
    dropbacks_sql = """
-- uses: current_plays
SELECT * FROM (SELECT season, posteam, defteam, yards_gained FROM current_plays WHERE dropback)
WHERE COLUMNS(*) IS NOT NULL
"""
    expected = {}
    for (season,), plays in group_sql_results(
        dropbacks_sql, datasets[dataset], 1
    ).items():
        offenses, defenses, yards = zip(*plays)
        mean = np.mean(yards)
        effects = fit_ridge_effects(list(zip(offenses, defenses, yards - mean)), 100)
        for team in {*offenses, *defenses}:
            ratings = [
                mean + effects.get((side, team), 0) for side in ("left", "right")
            ]
            expected[season, team] = pytest.approx(
                (offenses.count(team), defenses.count(team), *ratings), abs=1e-9
            )
    assert {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.opponent_adjusted_passing(spark, datasets[dataset])
        )
    } == expected


@parametrize_datasets
def test_touchdown_probability_equals_mean_next_state_value(spark, datasets, dataset):
    transitions_sql = """
-- uses: current_plays
SELECT season, down, zone, touchdown = 1 AS scored, lead(down) OVER w AS next_down, lead(zone) OVER w AS next_zone
FROM (SELECT *, ceil(yardline_100 / 10)::INT AS zone FROM current_plays)
WHERE drive IS NOT NULL AND down BETWEEN 1 AND 4 AND yardline_100 BETWEEN 1 AND 99
WINDOW w AS (PARTITION BY season, game_id, drive ORDER BY play_id)
"""
    plays_by_state = group_sql_results(transitions_sql, datasets[dataset], 3)
    rows = collect_sorted_rows(queries.drive_touchdown_odds(spark, datasets[dataset]))
    probabilities = {row[:3]: row[4] for row in rows}
    assert {row[:3]: row[3] for row in rows} == {
        state: len(plays) for state, plays in plays_by_state.items()
    }
    for state, plays in plays_by_state.items():
        next_state_values = [
            1 if scored else probabilities.get((state[0], down, zone), 0)
            for scored, down, zone in plays
        ]
        assert probabilities[state] == pytest.approx(
            np.mean(next_state_values), abs=1e-12
        )


@parametrize_datasets
def test_approx_quantiles_are_within_rank_error_bound(spark, datasets, dataset):
    scores_sql = """SELECT season, position, fantasy_points_ppr FROM weekly_stats
        WHERE position IN ('QB', 'RB', 'WR', 'TE') AND NOT isnan(fantasy_points_ppr)"""
    groups = group_sql_results(scores_sql, datasets[dataset], 2)
    rows = collect_sorted_rows(approx_points_quantiles(spark, datasets[dataset]))
    assert {row[:2]: row[2] for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for season, position, count, *estimates in rows:
        sorted_scores = sorted(score for (score,) in groups[season, position])
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert estimate in [
                s
                for rank, s in enumerate(sorted_scores, 1)
                if abs(rank - q * count) <= 0.005 * count + 1
            ]


@parametrize_datasets
def test_distinct_receiver_count_is_exact_at_low_cardinality(spark, datasets, dataset):
    exact_counts_sql = """SELECT season, posteam, count(*) AS target_rows, count(DISTINCT receiver_player_id) AS receivers
        FROM plays WHERE posteam IS NOT NULL AND receiver_player_id IS NOT NULL
        GROUP BY CUBE (season, posteam) HAVING count(*) > 0"""
    assert_same_rows(
        approx_distinct_receivers(spark, datasets[dataset]),
        run_sql(exact_counts_sql, datasets[dataset]),
    )


def test_high_cardinality_receiver_estimate_is_accurate_and_ignores_duplicates(spark):
    columns = (
        "int(id % 2) AS season",
        "'AAA' AS posteam",
        "string(id) AS receiver_player_id",
    )
    plays_df = spark.range(300_000).selectExpr(*columns)
    estimates_df = teams.estimate_distinct_receivers(teams.receiver_sketches(plays_df))
    assert all(
        row.receivers == pytest.approx(row.target_rows, rel=0.05)
        for row in estimates_df.collect()
    )
    estimates_with_duplicates_df = teams.estimate_distinct_receivers(
        teams.receiver_sketches(plays_df.union(plays_df).repartition(3))
    )
    assert_same_rows(
        estimates_with_duplicates_df,
        estimates_df.withColumn("target_rows", col("target_rows") * 2),
    )
