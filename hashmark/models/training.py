"""Shared utilities for model training, persistence, scoring and evaluation."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from hashmark.operators.relational import literal_table

log = logging.getLogger(__name__)

_PROBABILITY_EPSILON = 1e-6


class Evaluation(NamedTuple):
    """Model and baseline errors on held-out rows."""

    rows: int
    error: float | None
    baseline_error: float | None


class Predictions(NamedTuple):
    """A model's scored rows and evaluation metrics."""

    rows: DataFrame
    evaluation: Evaluation


def evaluate(
    metric_name: str,
    held_out: DataFrame,
    error_expr: str,
    baseline_error_expr: str,
    model_path: str,
) -> Evaluation:
    """Evaluate two aggregate SQL expressions on the held-out rows, log the results and save them with the model."""
    evaluation = Evaluation(
        *held_out.selectExpr("count(*)", error_expr, baseline_error_expr).first()
    )
    log.info(
        "%s on %d held-out rows: %s, against %s for the baseline",
        metric_name,
        *evaluation,
    )
    schema = "measure string, rows bigint, error double, baseline_error double"
    report = literal_table(
        held_out.sparkSession,
        [{"measure": metric_name, **evaluation._asdict()}],
        schema,
    )
    report.write.json(f"{model_path}/evaluation")
    return evaluation


def feature_vector(terms: Sequence[str]) -> Column:
    """Assemble numeric or boolean SQL terms into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        expr(f"array({', '.join(f'zeroifnull(double({term}))' for term in terms)})")
    )


def fit_classifier(
    examples: DataFrame, terms: Sequence[str], model_path: str, reg_param: float = 1e-4
) -> LogisticRegressionModel:
    """Fit a logistic regression on a boolean ``label`` and a ``weight``, save it to a new directory and reload it.

    One low-weight dummy example per class is added so that fitting succeeds even when a class is missing.
    """
    dummy_examples = literal_table(
        examples.sparkSession, [{"label": 0}, {"label": 1}], "label double"
    )
    training = examples.select(
        col("label").cast("double"), "weight", feature_vector(terms).alias("features")
    )
    training = training.union(
        dummy_examples.select("label", lit(0.01), feature_vector(["0"] * len(terms)))
    )
    LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-5).fit(
        training
    ).save(model_path)
    return LogisticRegressionModel.load(model_path)


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, terms: Sequence[str]
) -> DataFrame:
    """Add the positive-class ``probability``, rescaled to lie strictly between 0 and 1."""
    scored = model.transform(df.withColumn("features", feature_vector(terms)))
    probability = _PROBABILITY_EPSILON + vector_to_array(col("probability"))[1] * (
        1 - 2 * _PROBABILITY_EPSILON
    )
    return scored.select(*df.columns, probability.alias("probability"))
