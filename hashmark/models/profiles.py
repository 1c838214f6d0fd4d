"""Similarity search and clustering of player-seasons by weekly usage."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from hashmark.models.training import feature_vector
from hashmark.operators.neighbors import nearest_neighbors
from hashmark.plans.selection import current_lines, has_position
from hashmark.scratch import materialize
from hashmark.session import run_concurrently
from hashmark.settings import CURRENT_SEASON, ROUTE_POSITIONS

# Maps each feature to its source stat and scaling divisor. Ten yards have the same weight as one touch.
SIMILARITY_FEATURES = {
    "mean_targets": ("targets", 1),
    "mean_receptions": ("receptions", 1),
    "mean_carries": ("carries", 1),
    "mean_yards": ("receiving_yards", 10),
    "mean_air": ("receiving_air_yards", 10),
}
ROLE_FEATURES = {
    name: SIMILARITY_FEATURES[name]
    for name in ("mean_targets", "mean_carries", "mean_air")
}

MIN_LINES = 3


def build_usage_profiles(
    weekly_stats: DataFrame,
    keys: Sequence[str],
    features: Mapping[str, tuple[str, int]],
) -> DataFrame:
    """Average the current stat lines of receivers and backs by ``keys``, requiring at least ``MIN_LINES`` per group."""
    stats = [stat for stat, _ in features.values()]
    stat_lines = current_lines(
        weekly_stats, "position", *stats, keep=has_position(ROUTE_POSITIONS)
    )
    means = (
        expr(f"avg(zeroifnull({stat})) / {divisor} AS {name}")
        for name, (stat, divisor) in features.items()
    )
    profiles = stat_lines.groupBy(*keys).agg(count("*").alias("lines"), *means)
    return profiles.where(col("lines") >= MIN_LINES).drop("lines")


def find_comparables(
    weekly_stats: DataFrame, season: int = CURRENT_SEASON, num_neighbors: int = 5
) -> DataFrame:
    """For each receiver in ``season``, find the most similar earlier seasons by other players at the same position."""
    profiles = build_usage_profiles(
        weekly_stats, ["player_id", "season", "position"], SIMILARITY_FEATURES
    )
    points = materialize(
        profiles.withColumnsRenamed({"player_id": "owner", "season": "item"})
    )
    current = points.where(col("item") == season)
    historical = points.where(col("item") < season)
    return nearest_neighbors(
        current, historical, "position", list(SIMILARITY_FEATURES), num_neighbors
    ).selectExpr(
        "owner AS player_id",
        "position",
        "place",
        "neighbor_owner AS similar_id",
        "neighbor_item AS similar_season",
        "distance",
    )


def assign_archetypes(
    weekly_stats: DataFrame, num_clusters: int = 6, num_runs: int = 3
) -> DataFrame:
    """Assign each player-season an ``archetype`` using k-means on usage, regardless of listed position.

    Identical profiles are fitted as one weighted point. k-means can converge to a poor local optimum, so several
    seeds run concurrently and the model with the lowest training cost is selected.
    """
    profiles = materialize(
        build_usage_profiles(weekly_stats, ["player_id", "season"], ROLE_FEATURES)
    )
    points = materialize(
        profiles.groupBy(*ROLE_FEATURES).agg(count("*").alias("seasons"))
    )
    if points.isEmpty():
        return profiles.withColumn("archetype", lit(0))
    features = feature_vector(list(ROLE_FEATURES))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=100,
            weightCol="seasons",
            predictionCol="archetype",
        )
        return kmeans.fit(points.withColumn("features", features))

    best_model = min(
        run_concurrently(points.sparkSession, fit_kmeans, range(num_runs)),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def archetype_means(assignments: DataFrame) -> DataFrame:
    """Return the size and mean usage of each archetype."""
    means = (avg(name).alias(name) for name in ROLE_FEATURES)
    return assignments.groupBy("archetype").agg(count("*").alias("seasons"), *means)
