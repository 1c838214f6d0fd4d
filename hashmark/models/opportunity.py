"""Estimate expected points from throws, targets and carries, independent of player identity.

Training opportunities are aggregated by situation before fitting, so the size of the regression input is bounded
regardless of the number of plays.
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hashmark.models.plays import DOWN_AND_FORMATION, bin_sql
from hashmark.models.training import Predictions, evaluate, feature_vector
from hashmark.operators.joins import broadcast_summary
from hashmark.plans.plays.players import score_plays
from hashmark.plans.selection import current_plays
from hashmark.scratch import materialize
from hashmark.settings import CURRENT_SEASON

_SITUATION_FEATURES = {
    **DOWN_AND_FORMATION,
    "depth": bin_sql("air_yards", -10, 65),
    "distance": bin_sql("ydstogo", 1, 20),
    "to_goal": bin_sql("yardline_100", 1, 99),
}
_OPPORTUNITY_STACK_SQL = """stack(3,
    'throw', nvl2(receiver_player_id, passer_player_id, NULL), passer_hundredths,
    'target', receiver_player_id, receiver_hundredths,
    'carry', rusher_player_id, rusher_hundredths
) AS (kind, player_id, hundredths)"""

# Touchdowns depend on the remaining yards to the goal line; catches and yards depend on pass depth.
_YARDS_TO_GOAL_CUTOFFS = (0, 1, 2, 3, 5, 7, 10, 15, 25)
_SHARED_TERMS = (
    "1",
    *(f"down = {down}" for down in (2, 3, 4)),
    "shotgun",
    "ln(distance / 10)",
)
_CARRY_TERMS = (
    *_SHARED_TERMS,
    *(f"to_goal <= {yards}" for yards in _YARDS_TO_GOAL_CUTOFFS[1:]),
)
_PASS_TERMS = (
    *_SHARED_TERMS,
    "depth IS NULL",
    "depth >= distance",
    "to_goal <= 10",
    "to_goal <= 20",
    *(f"greatest(depth - {yards}, 0)" for yards in (-10, 0, 10, 20, 30, 45)),
    *(f"to_goal - depth <= {yards}" for yards in _YARDS_TO_GOAL_CUTOFFS),
    *(f"if(to_goal - depth <= {yards}, depth, 0)" for yards in (0, 3, 10)),
)
_TERMS = tuple(
    f"if(kind = '{kind}', double({term}), 0)"
    for kind, terms in (
        ("throw", _PASS_TERMS),
        ("target", _PASS_TERMS),
        ("carry", _CARRY_TERMS),
    )
    for term in terms
)

# Divided by the number of opportunities to get the ridge penalty, so regularization weakens as the data grows.
_PENALTY_OPPORTUNITIES = 200


def predict_opportunity(
    plays: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> Predictions:
    """Return opportunity counts, actual points and expected points per player and game.

    The model is trained on earlier seasons and evaluated on ``season``. Its only features are the opportunity
    type and the game situation. The baseline predicts the training mean for each opportunity type.
    """
    opportunities = materialize(_extract_opportunities(plays))
    situations = materialize(
        opportunities.where(col("season") < season)
        .groupBy("kind", *_SITUATION_FEATURES)
        .agg(count("*").alias("weight"), expr("avg(hundredths) / 100 AS label"))
    )
    baselines = situations.groupBy("kind").agg(
        expr("sum(weight * label) / sum(weight) AS baseline")
    )
    scored = opportunities.join(broadcast_summary(baselines), "kind", "left")
    if num_opportunities := situations.selectExpr("sum(weight)").first()[0]:
        regression = LinearRegression(
            weightCol="weight", regParam=_PENALTY_OPPORTUNITIES / num_opportunities
        )
        regression.fit(situations.withColumn("features", feature_vector(_TERMS))).save(
            model_path
        )
        scored = scored.withColumn(
            "expected", expr(_model_to_sql(LinearRegressionModel.load(model_path)))
        )
    else:
        scored = scored.withColumn("expected", lit(0.0))

    player_games = materialize(
        scored.groupBy("season", "game_id", "player_id").agg(
            expr("count_if(kind = 'throw') AS throws"),
            expr("count_if(kind = 'target') AS targets"),
            expr("count_if(kind = 'carry') AS carries"),
            expr("sum(hundredths) / 100 AS actual_points"),
            expr("zeroifnull(sum(baseline)) AS baseline_points"),
            F.sum("expected").alias("expected_points"),
        )
    )
    error_exprs = (
        f"sqrt(avg(pow({prefix}_points - actual_points, 2)))"
        for prefix in ("expected", "baseline")
    )
    held_out = player_games.where(col("season") == season)
    return Predictions(
        player_games,
        evaluate("Root mean squared error", held_out, *error_exprs, model_path),
    )


def _extract_opportunities(plays: DataFrame) -> DataFrame:
    situation_exprs = (
        f"{term} AS {name}" for name, term in _SITUATION_FEATURES.items()
    )
    has_opportunity = expr(
        "receiver_player_id IS NOT NULL OR rusher_player_id IS NOT NULL"
    )
    current = current_plays(
        score_plays(plays, "season", *situation_exprs), keep=has_opportunity
    )
    return current.selectExpr(
        "season", "game_id", *_SITUATION_FEATURES, _OPPORTUNITY_STACK_SQL
    ).where("player_id IS NOT NULL")


def _model_to_sql(model: LinearRegressionModel) -> str:
    """Convert the model to a SQL expression to avoid building a feature vector for every opportunity."""
    weighted_terms = [
        f"{coefficient!r}D * zeroifnull({term})"
        for coefficient, term in zip(model.coefficients.toArray().tolist(), _TERMS)
    ]
    return " + ".join([f"{model.intercept!r}D", *weighted_terms])
