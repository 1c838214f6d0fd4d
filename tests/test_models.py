"""Evaluate models on held-out data or on synthetic data with known ground truth."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from hashmark import Feeds, League, refresh_auction_values
from hashmark.definitions import get_definition, expand_dependencies
from hashmark.models import (
    age_curve,
    blocking,
    name_matching,
    next_season,
    opportunity,
    plays,
    queries,
)
from hashmark.plans.plays.players import aggregate_game_points, score_plays
from hashmark.plans.routes.inputs import load_player_weeks
from hashmark.plans.routes.weekly import aggregate_player_seasons
from hashmark.plans.valuation.hindsight import with_age
from hashmark.plans.weekly.points import aggregate_regular_seasons
from hashmark.plans.weekly.usage import aggregate_tracking_seasons
from hashmark.query_index import all_queries
from tests.support import (
    assert_same_rows,
    at,
    build_feed_table,
    run_sql,
    table,
    collect_sorted_rows,
    write_feeds,
)

MODEL_QUERIES = [
    name
    for name, query in all_queries().items()
    if query.__module__ == queries.__name__
]


def run_sql_to_pandas(statement, data_dir):
    return run_sql(expand_dependencies(statement), data_dir).to_pandas()


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


@pytest.mark.parametrize("dataset", ["awkward", "empty"])
@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_models_return_finite_values_on_edge_case_feeds(spark, datasets, name, dataset):
    rows = collect_sorted_rows(all_queries()[name](spark, datasets[dataset]))
    assert rows or dataset == "empty"
    assert np.isfinite(
        [value for row in rows for value in row if isinstance(value, float)]
    ).all()


@pytest.mark.parametrize(
    ("predict", "label", "condition", "required"),
    [
        (plays.predict_dropbacks, "dropback", "play_type IN ('pass', 'run')", 0.9),
        (
            plays.predict_catches,
            "complete_pass = 1",
            "receiver_player_id IS NOT NULL AND air_yards IS NOT NULL",
            0.97,
        ),
    ],
)
def test_play_models_beat_the_base_rate(
    spark, datasets, tmp_path, predict, label, condition, required
):
    columns = f"game_id, play_id, season, coalesce({label}, false) AS truth"
    labels = run_sql_to_pandas(
        f"-- uses: current_plays\nSELECT {columns} FROM current_plays WHERE {condition}",
        datasets["small"],
    )
    result = predict(Feeds(spark, datasets["small"]).plays(), str(tmp_path / "model"))
    scored = (
        result.rows.toArrow()
        .to_pandas()
        .merge(labels.query("season == 2025"), how="outer", validate="1:1")
    )

    assert (scored.iloc[:, 3] == scored.truth).all() and scored.probability.between(
        0, 1, "neither"
    ).all()
    loss = log_loss(scored.truth, scored.probability)
    baseline_loss = log_loss(scored.truth, labels.query("season < 2025").truth.mean())
    assert loss <= required * baseline_loss
    assert result.evaluation == pytest.approx((len(scored), loss, baseline_loss))
    assert spark.read.json(
        str(tmp_path / "model" / "evaluation")
    ).first().error == pytest.approx(loss)


@pytest.mark.parametrize("dataset", ["small", "large"])
def test_expected_points_beat_the_mean_per_opportunity_type(
    spark, datasets, tmp_path, dataset
):
    plays_df = Feeds(spark, datasets[dataset]).plays()
    result = opportunity.predict_opportunity(plays_df, str(tmp_path / "model"))
    opportunities_sql = """
-- uses: current_plays
SELECT season, game_id, player_id, count_if(kind = 1)::BIGINT AS throws, count_if(kind = 2)::BIGINT AS targets,
    count_if(kind = 3)::BIGINT AS carries
FROM (
    SELECT season, game_id, unnest([1, 2, 3]) AS kind,
        unnest([if(receiver_player_id NOTNULL, passer_player_id, NULL), receiver_player_id, rusher_player_id]) player_id
    FROM current_plays
)
WHERE player_id IS NOT NULL GROUP BY ALL
"""
    assert_same_rows(
        result.rows.select(result.rows.columns[:6]),
        run_sql(expand_dependencies(opportunities_sql), datasets[dataset]),
    )
    scored = result.rows.join(
        aggregate_game_points(score_plays(plays_df)), ["game_id", "player_id"]
    )
    assert scored.where(
        "throws + targets + carries = involvements AND actual_points <> points"
    ).isEmpty()
    pdf = result.rows.where("season = 2025").toArrow().to_pandas()
    error, baseline_error = np.linalg.norm(
        pdf[["expected_points", "baseline_points"]].T - pdf.actual_points, axis=1
    )
    assert error <= 0.92 * baseline_error
    assert result.evaluation.error / result.evaluation.baseline_error == pytest.approx(
        error / baseline_error
    )


def test_compute_over_expected_returns_mean_residual_and_z_score(spark):
    df = table(
        spark,
        "who string, caught boolean, probability double",
        [("a", True, 0.5)] * 4 + [("b", False, 0.2)],
    )
    over_expected = plays.compute_over_expected(df, "who", "caught")
    assert collect_sorted_rows(over_expected) == [
        ("a", 4, 4, 2.0, 0.5, 2.0),
        ("b", 1, 0, 0.2, -0.2, pytest.approx(-0.5)),
    ]


def test_next_season_model_beats_the_position_mean_without_data_leakage(
    spark, datasets, tmp_path
):
    feeds = Feeds(spark, datasets["large"])
    result = next_season.predict_next_season(
        feeds.weekly_stats(), feeds.registry(), str(tmp_path / "all")
    )
    labels_sql = """
-- uses: season_finishes
WITH examples AS (SELECT * FROM season_finishes WHERE weeks >= 3)
SELECT a.player_id, a.position, b.points_per_week AS actual,
    avg(b.points_per_week) FILTER (a.season <= 2023) OVER (PARTITION BY a.position) AS baseline
FROM examples a
LEFT JOIN examples b ON b.player_id = a.player_id AND b.position = a.position AND b.season = a.season + 1
QUALIFY a.season = 2024
"""
    assert_same_rows(
        result.rows.drop("predicted"),
        run_sql(expand_dependencies(labels_sql), datasets["large"]),
    )
    pdf = result.rows.toArrow().to_pandas().dropna()
    rmse, baseline_rmse = (
        np.sqrt(np.mean((pdf[column] - pdf.actual) ** 2))
        for column in ("predicted", "baseline")
    )
    assert len(pdf) >= 300 and rmse <= 0.9 * baseline_rmse
    assert result.evaluation == pytest.approx((len(pdf), rmse, baseline_rmse))

    historical_stats = feeds.weekly_stats().where("season < 2025")
    historical_result = next_season.predict_next_season(
        historical_stats, feeds.registry(), str(tmp_path / "past")
    )
    assert_same_rows(historical_result.rows.drop("actual"), result.rows.drop("actual"))


@pytest.mark.parametrize("dataset", ["small", "large"])
def test_name_matching_makes_fewer_errors_than_baseline_join(
    spark, datasets, tmp_path, dataset
):
    feeds = Feeds(spark, datasets[dataset])
    result = name_matching.link_entries(
        feeds.directory(), feeds.registry(), str(tmp_path / "model")
    )
    baseline = run_sql(
        get_definition("join_name_position"), datasets[dataset]
    ).to_pandas()
    links = (
        result.rows.toArrow()
        .to_pandas()
        .merge(baseline, how="outer", on="sleeper_id", validate="1:1")
    )

    assert (links.predicted_id.isna() == links.confidence.isna()).all()
    assert links.confidence.dropna().between(0, 1).all()
    held_out = links[links.held_out & links.known_id.notna()]
    errors, baseline_errors = (
        (held_out[column] != held_out.known_id).sum()
        for column in ("predicted_id", "matched_id")
    )
    assert baseline_errors >= 10 and errors <= 0.75 * baseline_errors
    assert result.evaluation == (len(held_out), errors, baseline_errors)


def test_frequent_placeholder_name_does_not_degrade_other_matches(
    spark, datasets, tmp_path
):
    def overwrite_sampled_rows(df, key, **values):
        is_sampled = pmod(F.hash(key), lit(3)) == 0
        return df.withColumns(
            {
                name: when(is_sampled, value).otherwise(col(name))
                for name, value in values.items()
            }
        )

    feeds = Feeds(spark, datasets["small"])
    directory = overwrite_sampled_rows(
        feeds.directory(), "gsis_id", first_name="Not", last_name="Known", age=25.0
    )
    registry = overwrite_sampled_rows(
        feeds.registry(), "gsis_id", display_name="Not Known"
    )
    links = name_matching.link_entries(
        directory, registry, str(tmp_path / "model")
    ).rows
    real_name_links = links.where("known_id IS NOT NULL").join(
        directory.where("last_name <> 'Known'"), "sleeper_id"
    )
    assert (
        real_name_links.selectExpr("avg(int(predicted_id <=> known_id))").first()[0]
        >= 0.95
    )


def test_name_matching_disambiguates_players_with_the_same_name(spark, tmp_path):
    players = [
        {"gsis_id": f"G{n}", "team": f"T{n % 30}", "age": 21 + n // 30}
        for n in range(300)
    ]
    data_dir = write_feeds(
        tmp_path / "feeds",
        player_master=[
            {
                "src_order": n,
                "display_name": "Sam Vale",
                "position": "WR",
                "gsis_id": player["gsis_id"],
            }
            | {
                "latest_team": player["team"],
                "birth_date": date(2026 - player["age"], 5, 5),
            }
            for n, player in enumerate(players)
        ],
        player_directory=[
            {
                "sleeper_id": str(n),
                "first_name": "Sám",
                "last_name": ("Vale", "Vael")[n % 7 == 0],
                "position": "WR",
            }
            | player
            for n, player in enumerate(players)
        ],
    )
    assert queries.learned_name_matching(spark, data_dir).where(
        "predicted_id = known_id"
    ).count() == len(players)


def test_name_matching_splits_confidence_across_duplicates_and_keeps_fuzzy_candidates(
    spark, datasets, tmp_path
):
    def make_player(gsis_id, name, team="AAA", birth_year=2000):
        attributes = {
            "position": "WR",
            "latest_team": team,
            "birth_date": date(birth_year, 5, 5),
        }
        return {"src_order": -1, "gsis_id": gsis_id, "display_name": name} | attributes

    name_counts = {"Abe Quill": 2, "Bo Marrow": 8, "Cy Tindle": 9, "Dax Usher": 50}
    players = [
        make_player(f"{name} {n:02}", name)
        for name, count in name_counts.items()
        for n in range(count)
    ]
    players += [
        make_player("long", "Christopher Vale"),
        make_player("john", "John Hart"),
        make_player("jon", "Jon Hart", "BBB", 1985),
    ]
    entries = [
        {
            "sleeper_id": name,
            "first_name": name,
            "position": "WR",
            "team": "AAA",
            "age": 26.0,
        }
        for name in (*name_counts, "Christo Vale", "Jon Hart")
    ]
    feeds = Feeds(spark, datasets["small"])
    directory = feeds.directory().unionByName(
        spark.createDataFrame(build_feed_table("player_directory", entries))
    )
    registry = feeds.registry().unionByName(
        spark.createDataFrame(build_feed_table("player_master", players))
    )
    links = {
        row[0]: row
        for row in name_matching.link_entries(
            directory, registry, f"{tmp_path}/model"
        ).rows.collect()
    }
    assert [links[name].confidence for name in name_counts] == pytest.approx(
        [1 / count for count in name_counts.values()], rel=0.1
    )
    expected = {"Dax Usher": "Dax Usher 00", "Christo Vale": "long", "Jon Hart": "john"}
    assert {name: links[name].predicted_id for name in expected} == expected


@pytest.mark.parametrize("dataset", ["small", "awkward"])
def test_similar_receivers_match_brute_force_nearest_neighbors(
    spark, datasets, dataset
):
    profiles_sql = """
-- uses: current_lines
SELECT player_id, season, position, avg(coalesce(COLUMNS(['targets', 'receptions', 'carries']), 0)),
    avg(coalesce(COLUMNS(['receiving_yards', 'receiving_air_yards']), 0)) / 10
FROM current_lines WHERE position IN ('WR', 'TE', 'RB') GROUP BY ALL HAVING count(*) >= 3
"""
    profiles = {
        row[:3]: np.array(row[3:])
        for row in collect_sorted_rows(
            run_sql(expand_dependencies(profiles_sql), datasets[dataset])
        )
    }
    expected = []
    for (player, season, position), vector in sorted(profiles.items()):
        candidates = [
            v
            for (p, s, pos), v in profiles.items()
            if season == 2025 > s and p != player and pos == position
        ]
        nearest = sorted(
            np.linalg.norm(vector - candidate) for candidate in candidates
        )[:5]
        expected += [
            (player, position, rank, pytest.approx(distance))
            for rank, distance in enumerate(nearest, 1)
        ]
    actual = collect_sorted_rows(queries.similar_receivers(spark, datasets[dataset]))
    assert [(*row[:3], row[5]) for row in actual] == expected
    for player, position, _, neighbor, season, distance in actual:
        difference = (
            profiles[player, 2025, position] - profiles[neighbor, season, position]
        )
        assert distance == pytest.approx(np.linalg.norm(difference))


@pytest.mark.parametrize("dataset", ["tiny", "small", "large"])
def test_archetype_clusters_are_compact_and_converged(spark, datasets, dataset):
    pdf = queries.usage_archetypes(spark, datasets[dataset]).toArrow().to_pandas()
    features = pdf[["mean_targets", "mean_carries", "mean_air"]]
    centroids = features.groupby(pdf.archetype).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (squared_distances.argmin(axis=1) == pdf.archetype).mean() >= 0.97
    assert (
        squared_distances[pdf.index, pdf.archetype].sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 5
    )


def test_low_usage_players_still_form_six_archetypes(spark, tmp_path):
    usages = [
        (targets, carries, air_yards)
        for targets in range(4)
        for carries in range(3)
        for air_yards in range(10)
    ]
    stat_lines = [
        {
            "player_id": str(usage),
            "season": 2025,
            "week": week,
            "position": "WR",
            "loaded_at": at(0),
        }
        | dict(
            zip(
                ("targets", "carries", "receiving_air_yards"),
                usage if week == 1 else (),
            )
        )
        for usage in usages
        for week in range(1, 18)
    ]
    assignments = queries.usage_archetypes(
        spark, write_feeds(tmp_path, weekly_stats=stat_lines)
    )
    assert assignments.select("archetype").distinct().count() == 6


def test_learned_age_curve_predicts_future_value_better_than_configured_curve(
    spark, datasets
):
    """Fit on seasons through 2021 and evaluate on 2022-2025 discounted points for players with 3+ weeks in 2022."""
    feeds = Feeds(spark, datasets["large"])
    seasons = aggregate_regular_seasons(feeds.weekly_stats())
    curve = age_curve.fit_age_curve(seasons.where("season <= 2021"), feeds.registry())
    held_out_by_player = seasons.where("season >= 2022").groupBy(
        "player_id", "position"
    )
    discounted_points = held_out_by_player.agg(
        expr("sum(points_per_week * pow(0.85, season - 2022)) AS worth")
    )
    cohort = with_age(seasons.where("season = 2022 AND weeks >= 3"), feeds.registry())
    pdf = (
        cohort.join(discounted_points, ["player_id", "position"])
        .join(curve, ["position", "age"])
        .toArrow()
        .to_pandas()
    )

    def compute_rmse(multiplier_col):
        predicted = pdf.points_per_week * pdf[multiplier_col]
        sums = [
            (predicted * values).groupby(pdf.position).transform("sum")
            for values in (pdf.worth, predicted)
        ]
        return np.sqrt(np.mean((predicted * sums[0] / sums[1] - pdf.worth) ** 2))

    assert len(pdf) > 200 and compute_rmse("multiplier") < compute_rmse(
        "configured_multiplier"
    )


def test_age_curve_recovers_synthetic_decline(spark):
    """RB retention drops 4 percentage points per year of age. QB attrition is 50% at every age."""
    seasons, registry = [], []
    for age in range(21, 39):
        for n in range(200):
            rb_id, qb_id = f"B{age}-{n}", f"Q{age}-{n}"
            registry += [(player, date(2020 - age, 6, 1)) for player in (rb_id, qb_id)]
            seasons += [
                (rb_id, "RB", 2020, 9, 10.0),
                (rb_id, "RB", 2021, 9, 10 - 0.4 * (age - 21)),
            ]
            seasons += [
                (qb_id, "QB", season, 9, 10.0) for season in (2020, 2021)[: 1 + n % 2]
            ]
    curve = age_curve.fit_age_curve(
        table(
            spark,
            "player_id string, position string, season int, weeks int, points_per_week double",
            seasons,
        ),
        table(spark, "gsis_id string, birth_date date", registry),
    )
    fitted = curve.toArrow().to_pandas().sort_values("age").set_index("position")
    assert list(fitted.retention["RB"]) == pytest.approx(
        [1 - 0.04 * years for years in range(18)], abs=0.01
    )
    assert (
        fitted.multiplier["RB"].is_monotonic_decreasing
        and fitted.multiplier["RB"].iloc[27 - 21] == 1
    )
    assert list(fitted.retention["QB"]) == pytest.approx([0.5] * 18)
    assert list(fitted.multiplier[["QB", "TE"]]) == pytest.approx([1] * 36)


def test_auction_pricing_accepts_learned_age_curve(spark, datasets, namespace):
    league = age_curve.with_learned_curve(
        League(), queries.fit_age_curve(spark, datasets["large"])
    )
    assert all(curve[2] > 1 > curve[-5] for curve in league.age_multipliers.values())
    prices = refresh_auction_values(
        Feeds(spark, datasets["small"]), namespace, league=league, dry_run=True
    )
    assert prices.where("rank <= 300").agg(F.sum("auction_value")).first()[0] == 3000


def adjust_synthetic_seasons(spark, block_rates, talent=lambda player: 1):
    """Simulate five 500-dropback seasons per player and return them adjusted for blocking.

    Target probability depends on separation, talent and block rate.
    """
    rng = random.Random(6)
    seasons = []
    separations = []
    for player, block_rate in block_rates.items():
        separation = rng.uniform(2, 4)
        for season in range(2020, 2025):
            target_probability = (
                (0.2 + 0.04 * (separation - 3)) * talent(player) * (1 - block_rate)
            )
            targets = sum(rng.random() < target_probability for _ in range(500))
            seasons.append(
                (
                    player,
                    player[:2],
                    season,
                    500.0,
                    targets,
                    7 * targets,
                    7 * targets / 500,
                    targets / 500,
                )
            )
            separations.append((player, season, separation))
    columns = "routes double, targets bigint, receiving_yards bigint, yprr double, target_rate double"
    adjusted = blocking.adjust_for_blocking(
        table(
            spark, f"gsis_id string, position string, season int, {columns}", seasons
        ),
        table(
            spark,
            "player_gsis_id string, season int, avg_separation double",
            separations,
        ),
    ).collect()
    assert len(adjusted) == len(seasons)
    return adjusted


def test_recovers_synthetic_block_rates(spark):
    true_rates = {
        f"{position}{n}": rate
        for position, rate in (("WR", 0), ("RB", 0.2))
        for n in range(80)
    }
    true_rates |= {f"TE{n}": (0.1, 0.5)[n % 2] for n in range(80)}
    adjusted = adjust_synthetic_seasons(spark, true_rates)
    for position, tolerance in (("WR", 0), ("RB", 0.02), ("TE", 0.05)):
        errors = [
            abs(row.block_rate - true_rates[row.gsis_id])
            for row in adjusted
            if row.position == position
        ]
        assert np.mean(errors) <= tolerance
    assert all(
        row.adjusted_yprr * row.adjusted_routes == pytest.approx(row.receiving_yards)
        for row in adjusted
    )


def test_block_rates_are_not_confounded_by_talent(spark):
    true_rates = {
        f"{position}{n}": rate
        for position, rate in (("WR", 0), ("TE", 0.3))
        for n in range(80)
    }
    adjusted = adjust_synthetic_seasons(
        spark, true_rates, talent=lambda player: (0.7, 1.3)[int(player[2:]) % 2]
    )
    assert all(
        row.block_rate == pytest.approx(true_rates[row.gsis_id], abs=0.05)
        for row in adjusted
    )


def test_blocking_adjustment_reduces_route_error_on_held_out_season(spark, datasets):
    feeds = Feeds(spark, datasets["large"])
    weeks = load_player_weeks(feeds).checkpoint()
    seasons = aggregate_player_seasons(weeks)
    tracking = aggregate_tracking_seasons(feeds.tracking("receiving"))
    charted_routes = (
        feeds.charted_routes(2025)
        .selectExpr("player_id AS gsis_id", "week", "route_snaps")
        .distinct()
    )
    held_out = weeks.join(charted_routes, ["gsis_id", "week"]).where(
        "season = 2025 AND position <> 'WR' AND route_snaps > 0"
    )

    def compute_errors(training_routes):
        join_keys = ["gsis_id", "position", "season"]
        joined_df = held_out.join(
            blocking.adjust_for_blocking(seasons, tracking, training_routes).select(
                *join_keys, "block_rate"
            ),
            join_keys,
        )
        error_exprs = (
            f"median(abs(routes * (1 - {rate}) - route_snaps))"
            for rate in ("block_rate", "0D")
        )
        return joined_df.selectExpr(*error_exprs).first()

    (chart_based_error, unadjusted_error), (target_based_error, _) = compute_errors(
        feeds.charted_routes().where("season < 2025")
    ), compute_errors(None)
    assert chart_based_error < target_based_error < unadjusted_error
