"""Gradient-boosted trees for binary classification, trained and scored using only DataFrame operations.

Features are binned and rows with identical bins are pre-aggregated. Each tree level then takes one aggregation:
the gradient and Hessian of the logistic loss per node, feature and bin (Chen and Guestrin, 2016). Only these
fixed-size histograms are collected to the driver. Scoring uses a single SQL expression.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from hashmark.llm.frames import temp_column_name
from hashmark.operators.relational import quoted
from hashmark.scratch import materialize

_BINS_PER_DOUBLING = 24
_ROWS_PER_TASK = 250_000
_L2_PENALTY = 1.0
# Histograms are summed in fixed point so that the trees don't depend on row order.
_FIXED_POINT_SCALE = 10**6


@dataclass
class Tree:
    """A decision tree where node n has children 2n and 2n + 1. Each split is (feature index, last left bin)."""

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=lambda: {1: 0.0})

    def sql(
        self, bins_col: str, leaf_values: Mapping[int, float], node: int = 1
    ) -> str:
        """Build a SQL expression that maps the bin array in ``bins_col`` to its leaf value."""
        if node not in self.splits:
            return f"{leaf_values[node]!r}D"
        feature, split_bin = self.splits[node]
        left = self.sql(bins_col, leaf_values, 2 * node)
        right = self.sql(bins_col, leaf_values, 2 * node + 1)
        return f"if({bins_col}[{feature}] <= {split_bin}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over non-negative numeric features. Nulls are treated as 0."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``. A model trained on no rows predicts 0.5."""
        bins_col = temp_column_name()
        binned_df = df.withColumn(bins_col, expr(_bins_sql(self.features)))
        return binned_df.withColumn(
            output_col, expr(_probability_sql(self.trees, bins_col))
        ).drop(bins_col)


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 10,
    depth: int = 3,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit ``trees`` trees to the boolean ``label`` column, ignoring rows with a null label."""
    binned_df = materialize(
        df.where(col(label).isNotNull())
        .groupBy(expr(_bins_sql(features)).alias("bins"))
        .agg(count("*").alias("rows"), count_if(label).alias("yes"))
    )
    binned_df = binned_df.coalesce(1 + binned_df.count() // _ROWS_PER_TASK)
    ensemble: list[Tree] = []
    for _ in range(trees):
        tree = Tree()
        for level in range(depth):
            if not _grow_tree(
                tree,
                _compute_histograms(binned_df, ensemble, tree, level),
                learning_rate,
            ):
                break
        ensemble.append(tree)
    return BoostedTrees(tuple(features), tuple(ensemble))


def _bins_sql(features: Sequence[str]) -> str:
    """Build SQL for equal-width log-scale binning, which needs no data scan and yields few bins for any range."""
    bin_exprs = (
        f"int({_BINS_PER_DOUBLING} * log2(1 + greatest({quoted(name)}, 0D)))"
        for name in features
    )
    return f"array({', '.join(bin_exprs)})"


def _probability_sql(trees: Sequence[Tree], bins_col: str) -> str:
    margin = " + ".join(["0D", *(tree.sql(bins_col, tree.values) for tree in trees)])
    return f"1 / (1 + exp(-({margin})))"


def _compute_histograms(
    df: DataFrame, ensemble: Sequence[Tree], tree: Tree, level: int
) -> dict[int, dict[int, list]]:
    """Return (bin, gradient, Hessian) tuples, sorted by bin, for each node and feature at ``level``."""
    leaf_sql = tree.sql("bins", {node: node for node in tree.values})
    sums_df = (
        df.selectExpr(
            "*",
            f"int({leaf_sql}) AS node",
            f"{_probability_sql(ensemble, 'bins')} AS chance",
        )
        .where(col("node") >= 2**level)
        .selectExpr(
            "node",
            "posexplode(bins) AS (feature, bin)",
            f"bigint({_FIXED_POINT_SCALE} * (yes - rows * chance)) AS gradient",
            f"bigint({_FIXED_POINT_SCALE} * chance * (1 - chance) * rows) AS curvature",
        )
        .groupBy("node", "feature", "bin")
        .sum("gradient", "curvature")
    )
    histograms: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
    for node, feature, bin_id, gradient, hessian in sorted(sums_df.collect()):
        histograms[node][feature].append(
            (bin_id, gradient / _FIXED_POINT_SCALE, hessian / _FIXED_POINT_SCALE)
        )
    return histograms


def _grow_tree(
    tree: Tree, histograms: Mapping[int, Mapping[int, list]], lr: float
) -> bool:
    """Apply each node's best loss-reducing split, if any, and return whether any split was added."""
    initial_num_splits = len(tree.splits)
    for node, feature_histograms in histograms.items():
        best_gain = 1e-9
        for feature, histogram in feature_histograms.items():
            bin_ids, gradients, hessians = zip(*histogram)
            *left_sums, total = zip(accumulate(gradients), accumulate(hessians))
            tree.values[node] = lr * _newton_step(*total)
            for i, left in enumerate(left_sums):
                right = (total[0] - left[0], total[1] - left[1])
                gain = (
                    left[0] * _newton_step(*left)
                    + right[0] * _newton_step(*right)
                    - total[0] * _newton_step(*total)
                )
                if gain > best_gain:
                    best_gain = gain
                    tree.splits[node] = (feature, (bin_ids[i] + bin_ids[i + 1]) // 2)
                    tree.values |= {
                        2 * node: lr * _newton_step(*left),
                        2 * node + 1: lr * _newton_step(*right),
                    }
    return len(tree.splits) > initial_num_splits


def _newton_step(gradient: float, hessian: float) -> float:
    return gradient / (hessian + _L2_PENALTY)
