"""Predict play outcomes from the game situation, independent of the players involved.

A situation is a small set of bounded integer features. Training plays are counted by situation before fitting,
so the size of the optimizer's input is bounded regardless of the number of plays.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from hashmark.models.training import (
    Predictions,
    evaluate,
    fit_classifier,
    with_probability,
)
from hashmark.plans.selection import (
    PLAY_KEY,
    current_plays,
    is_flag_set,
    is_dropback,
    is_pass_or_run,
)
from hashmark.scratch import materialize
from hashmark.settings import CURRENT_SEASON


class _FeatureSpec(NamedTuple):
    """SQL expressions for the situation features and the model terms derived from them."""

    situation: Mapping[str, str]
    terms: Sequence[str]


def bin_sql(column: str, low: int, high: int, step: int = 1) -> str:
    """Build SQL that clamps a column to the bounds and truncates it to a multiple of ``step``, preserving nulls."""
    return f"if({column} IS NULL, NULL, int(least(greatest({column}, {low}), {high}) / {step}) * {step})"


DOWN_AND_FORMATION = {
    "down": "if(down BETWEEN 1 AND 4, down, NULL)",
    "shotgun": "shotgun = 1",
}

_DROPBACK_SPEC = _FeatureSpec(
    {
        **DOWN_AND_FORMATION,
        "distance": bin_sql("ydstogo", 1, 20),
        "to_goal": bin_sql("yardline_100", 0, 99, 10),
        "margin": bin_sql("score_differential", -24, 24, 4),
        "clock": bin_sql("game_seconds_remaining", 0, 3599, 120),
    },
    (
        *(f"down = {down}" for down in (2, 3, 4)),
        "down IS NULL",
        "shotgun",
        "shotgun IS NULL",
        "distance - 10",
        "ln(distance / 10)",
        "if(down >= 3, ln(distance / 5), 0)",
        "to_goal - 50",
        "to_goal < 10",
        "margin",
        "margin * (1800 - clock) / 1800",
        "clock % 1800 < 120",
    ),
)

_CATCH_SPEC = _FeatureSpec(
    {
        **DOWN_AND_FORMATION,
        "depth": bin_sql("air_yards", -10, 65),
        "distance": bin_sql("ydstogo", 1, 20),
        "to_goal": bin_sql("yardline_100", 0, 20, 10),
    },
    (
        "depth",
        "greatest(depth - 20, 0)",
        "depth <= 0",
        "depth >= distance",
        "down >= 3",
        "shotgun",
        "to_goal < 10",
        "to_goal < 20",
    ),
)


def predict_dropbacks(
    plays: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> Predictions:
    """Predict the dropback probability of each pass or run in ``season``, training on earlier seasons.

    Only pre-snap features are used. A rate above the prediction reflects team tendency rather than game situation.
    """
    return _predict(
        plays,
        is_pass_or_run(),
        "posteam",
        "dropback",
        is_dropback(),
        _DROPBACK_SPEC,
        model_path,
        season,
    )


def predict_catches(
    plays: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> Predictions:
    """Predict the catch probability of each target in ``season``, training on earlier seasons.

    The model ignores passer and receiver identity, so summing over a player's targets gives expected receptions.
    """
    is_target = expr("receiver_player_id IS NOT NULL AND air_yards IS NOT NULL")
    return _predict(
        plays,
        is_target,
        "receiver_player_id",
        "caught",
        is_flag_set("complete_pass"),
        _CATCH_SPEC,
        model_path,
        season,
    )


def compute_over_expected(
    predictions: DataFrame, entity_col: str, outcome_col: str
) -> DataFrame:
    """Compute the actual minus expected outcome rate for each team or player.

    ``z_score`` is that difference in standard deviations, assuming outcomes follow the predicted probabilities.
    """
    totals = predictions.groupBy(entity_col).agg(
        count("*").alias("plays"),
        count_if(outcome_col).alias("actual"),
        F.sum("probability").alias("expected"),
        expr("sum(probability * (1 - probability)) AS variance"),
    )
    return totals.selectExpr(
        "* EXCEPT (variance)",
        "(actual - expected) / plays AS rate_over_expected",
        "(actual - expected) / sqrt(variance) AS z_score",
    )


def _predict(
    plays: DataFrame,
    predicate: Column,
    entity_col: str,
    outcome_col: str,
    label: Column,
    spec: _FeatureSpec,
    model_path: str,
    season: int,
) -> Predictions:
    situation_cols = [expr(term).alias(name) for name, term in spec.situation.items()]
    labeled_plays = current_plays(
        plays,
        entity_col,
        "season",
        label.alias("label"),
        *situation_cols,
        keep=predicate & (col("season") <= season),
    )
    # Build both datasets in one pass: plays to score keep their key, while training plays are aggregated into counts.
    play_key = when(col("season") == season, struct(*PLAY_KEY, entity_col)).alias(
        "play"
    )
    play_counts = materialize(
        labeled_plays.groupBy(play_key, "label", *spec.situation).agg(
            count("*").alias("weight")
        )
    )
    training = play_counts.where("play IS NULL")
    model = fit_classifier(training, spec.terms, model_path)
    scored = with_probability(play_counts.where("play IS NOT NULL"), model, spec.terms)

    base_rate = training.selectExpr("sum(if(label, weight, 0)) / sum(weight)").first()[
        0
    ]
    loss_exprs = (
        f"-avg(ln(if(label, {probability_col}, 1 - {probability_col})))"
        for probability_col in ("probability", "base_rate")
    )
    evaluation = evaluate(
        "Log loss",
        scored.withColumn("base_rate", lit(base_rate)),
        *loss_exprs,
        model_path,
    )
    return Predictions(
        scored.selectExpr("play.*", f"label AS {outcome_col}", "probability"),
        evaluation,
    )
