"""Predict next season's points per week from a player's career to date."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from hashmark.models.training import Predictions, evaluate, feature_vector
from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.plans.selection import with_next_season
from hashmark.plans.valuation.hindsight import with_age
from hashmark.plans.weekly.points import aggregate_regular_seasons
from hashmark.scratch import materialize
from hashmark.settings import CURRENT_SEASON, SKILL_POSITIONS

_PLAYER_KEYS = ["player_id", "position"]
_USAGE_STATS = ("attempts", "carries", "targets")

# Usage is more stable than points scored, and a short season is less predictive than a long one or a career.
_TERMS = (
    *(f"position = '{position}'" for position in SKILL_POSITIONS[1:]),
    *(f"mean_{stat}" for stat in _USAGE_STATS),
    "points_per_week",
    "points_per_week / weeks",
    "career_per_week",
    "if(age BETWEEN 18 AND 45, (age - 26) * career_per_week, 0)",
)

# Divided by the number of examples to get the ridge penalty, so regularization weakens as the data grows.
_PENALTY_ROWS = 20


def predict_next_season(
    weekly_stats: DataFrame,
    registry: DataFrame,
    model_path: str,
    season: int = CURRENT_SEASON - 1,
    min_weeks: int = 3,
) -> Predictions:
    """Predict next season's points per week for players with at least ``min_weeks`` weeks in ``season``.

    Training uses only earlier seasons, each labeled with the following year, so no data after ``season`` leaks
    into a prediction. The baseline is the training mean per position. ``actual`` holds the outcome, if known.
    """
    career_window = Window.partitionBy(*_PLAYER_KEYS).orderBy("season")
    eligible_seasons = aggregate_regular_seasons(weekly_stats, *_USAGE_STATS).where(
        col("weeks") >= min_weeks
    )
    careers = eligible_seasons.withColumn(
        "career_per_week",
        F.sum("points").over(career_window) / F.sum("weeks").over(career_window),
    )
    labeled = with_next_season(careers, _PLAYER_KEYS, ["points_per_week"]).drop(
        "median_points", "stddev_points"
    )
    examples = materialize(
        with_age(labeled, registry).withColumnRenamed("next_points_per_week", "actual")
    )
    examples = examples.withColumn("features", feature_vector(_TERMS))

    training = examples.where((col("season") < season) & isnotnull("actual"))
    baselines = broadcast_summary(
        training.groupBy("position").agg(avg("actual").alias("baseline"))
    )
    players = join_lookup(
        examples.where(col("season") == season), baselines, ["position"]
    ).fillna({"baseline": 0.0})
    if num_examples := training.count():
        regression = LinearRegression(
            labelCol="actual",
            predictionCol="predicted",
            regParam=_PENALTY_ROWS / num_examples,
        )
        regression.fit(training).save(model_path)
        players = LinearRegressionModel.load(model_path).transform(players)
    else:
        players = players.withColumn("predicted", col("baseline"))

    predictions = players.select(*_PLAYER_KEYS, "actual", "baseline", "predicted")
    error_exprs = (
        f"sqrt(avg(pow({prediction_col} - actual, 2)))"
        for prediction_col in ("predicted", "baseline")
    )
    return Predictions(
        predictions,
        evaluate(
            "Root mean squared error",
            predictions.where("actual IS NOT NULL"),
            *error_exprs,
            model_path,
        ),
    )
