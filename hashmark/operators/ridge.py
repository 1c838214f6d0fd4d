"""Ridge regression of an outcome on two categorical effects, such as an offense and a defense.

The normal equations are sparse: one unknown per key and side, coupled only through observed pairs. They are solved
by conjugate gradients with a diagonal (Jacobi) preconditioner, which takes a few dozen iterations. All groups are
solved together. In the formulation of Chronopoulos and Gear (1989), an iteration is one join and one aggregation,
and only two sums per group are collected to the driver.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, create_map, expr, lit, zeroifnull

from hashmark.operators.joins import join_lookup, fits_broadcast
from hashmark.operators.relational import union_by_name
from hashmark.scratch import materialize

_TOLERANCE = 1e-24
_MAX_STEPS = 1_000


def fit_two_way_effects(pairs: DataFrame, group_col: str, penalty: float) -> DataFrame:
    """Fit the per-group effects that minimize squared error plus ``penalty`` times the squared effects.

    ``pairs`` has one row per group and pair of string keys ``left`` and ``right``, with the number ``n`` of
    observations and the ``total`` of their outcomes. Assumes few groups, such as seasons, each of any size.
    The result has one row per group, ``side`` ("left" or "right") and ``key``, with its ``n`` and its ``effect``.
    """
    effect_keys = [group_col, "side", "key"]
    stack_expr = "stack(2, 'left', left, 'right', right, 'right', right, 'left', left)"
    edges = materialize(
        pairs.selectExpr(
            group_col,
            f"{stack_expr} AS (side, key, other_side, other_key)",
            "n",
            "total",
        )
    )
    state = materialize(
        edges.groupBy(*effect_keys)
        .agg(F.sum("n").alias("n"), F.sum("total").cast("double").alias("residual"))
        .withColumns(
            dict.fromkeys(("effect", "direction", "direction_image"), lit(0.0))
        )
    )
    can_broadcast = fits_broadcast(state.select(*effect_keys, "residual"))
    scaled_residual = col("residual") / (col("n") + float(penalty))
    matvec = expr("residual + pull")
    schedule = _StepSchedule()
    for _ in range(_MAX_STEPS):
        neighbors = state.select(*effect_keys, scaled_residual).toDF(
            group_col, "other_side", "other_key", "scaled"
        )
        off_diagonal = join_lookup(
            edges,
            broadcast(neighbors) if can_broadcast else neighbors,
            [group_col, "other_side", "other_key"],
        )
        combined = union_by_name(
            [state, off_diagonal.selectExpr(*effect_keys, "n * scaled AS pull")]
        )
        sums = (F.sum(name).alias(name) for name in combined.drop(*effect_keys).columns)
        state = materialize(combined.groupBy(*effect_keys).agg(*sums))

        dot_products = state.groupBy(group_col).agg(
            F.sum(scaled_residual * col("residual")), F.sum(scaled_residual * matvec)
        )
        step_sizes, momenta = schedule.advance(dot_products.collect())
        if not step_sizes:
            return state.select(*effect_keys, "n", "effect")
        step_size = _lookup_by_group(step_sizes, group_col)
        momentum = _lookup_by_group(momenta, group_col)
        direction = scaled_residual + momentum * col("direction")
        direction_matvec = matvec + momentum * col("direction_image")
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "residual": col("residual") - step_size * direction_matvec,
                "direction": direction,
                "direction_image": direction_matvec,
            }
        ).drop("pull")
    raise ArithmeticError(f"the effects did not converge in {_MAX_STEPS} steps")


class _StepSchedule:
    """Compute each group's step size and momentum until its error, relative to its initial error, is within tolerance."""

    def __init__(self) -> None:
        self.first_errors: dict = {}
        self.previous: dict = {}

    def advance(self, dot_products: list[tuple]) -> tuple[dict, dict]:
        step_sizes, momenta = {}, {}
        for group, error, curvature in dot_products:
            if error > _TOLERANCE * self.first_errors.setdefault(group, error):
                prev_error, prev_step_size = self.previous.get(
                    group, (float("inf"), 1.0)
                )
                momenta[group] = error / prev_error
                step_sizes[group] = error / (
                    curvature - momenta[group] * error / prev_step_size
                )
                self.previous[group] = error, step_sizes[group]
        return step_sizes, momenta


def _lookup_by_group(values: Mapping, group_col: str) -> Column:
    return zeroifnull(
        create_map(*map(lit, chain.from_iterable(values.items())))[col(group_col)]
    )
