"""Adjust estimated routes for tight ends and running backs to exclude dropbacks spent blocking.

For positions with charting data, a player's charted block rate is shrunk toward the position average, more
strongly for smaller samples. Uncharted players get the position average.

Without charting data, blocking is inferred from a shortfall in targets. Wide receivers provide the baseline
target rate for a given separation, and a tight end's or back's shortfall is attributed to blocking. This is an
upper estimate, because a position that runs routes but is targeted less often would also appear to be blocking.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, expr, regr_sxx, regr_sxy

from hashmark.functions.numbers import clip, is_finite
from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.relational import decimals_to_doubles
from hashmark.scratch import materialize

MAX_BLOCK_RATE = 0.9

_PLAYER_KEYS = ["gsis_id", "position"]
_SLOPE_PENALTY = 10


def adjust_for_blocking(
    route_seasons: DataFrame,
    tracking_seasons: DataFrame,
    charted_snaps: DataFrame | None = None,
) -> DataFrame:
    """Add ``block_rate``, ``adjusted_routes`` and ``adjusted_yprr`` to each player-season's route totals."""
    separations = tracking_seasons.where(is_finite("avg_separation")).select(
        col("player_gsis_id").alias("gsis_id"), "season", "avg_separation"
    )
    seasons = materialize(
        decimals_to_doubles(route_seasons).join(
            separations, ["gsis_id", "season"], "left"
        )
    )
    seasons_with_rates = seasons.join(
        _estimate_block_rates(_with_expected_targets(seasons)), _PLAYER_KEYS, "left"
    ).fillna({"block_rate": 0.0})
    if charted_snaps is not None:
        seasons_with_rates = _with_charted_rates(seasons_with_rates, charted_snaps)
    return seasons_with_rates.selectExpr(
        *_PLAYER_KEYS,
        "season",
        "routes",
        "targets",
        "receiving_yards",
        "yprr",
        "block_rate",
        "routes * (1 - block_rate) AS adjusted_routes",
        "yprr / (1 - block_rate) AS adjusted_yprr",
    )


def _with_charted_rates(
    seasons_with_rates: DataFrame, charted_snaps: DataFrame
) -> DataFrame:
    """Override ``block_rate`` for charted positions. Negative counts indicate missing film and are excluded.

    Blocks are modeled as binomial, and ``spread`` is the between-player variance in excess of sampling noise.
    """
    valid_snaps = charted_snaps.where(
        "position IN ('TE', 'RB') AND route_snaps >= 0 AND block_snaps >= 0"
    )
    weekly_snaps = valid_snaps.selectExpr(
        "player_id AS gsis_id",
        "position",
        "season",
        "week",
        "route_snaps",
        "block_snaps",
    )
    career_totals = materialize(
        weekly_snaps.distinct()
        .groupBy(*_PLAYER_KEYS)
        .agg(
            expr("double(sum(block_snaps)) AS blocks"),
            expr("sum(block_snaps) + sum(route_snaps) AS snaps"),
        )
        .where("snaps > 0")
    )
    position_priors = (
        career_totals.groupBy("position")
        .agg(
            expr("sum(blocks) / sum(snaps) AS usual"),
            expr("sum(blocks * blocks / snaps) / sum(snaps) AS mean_square"),
            avg("snaps").alias("mean_snaps"),
        )
        .withColumn("noise", expr("usual * (1 - usual)"))
        .withColumn(
            "spread",
            expr("greatest(mean_square - usual * usual - noise / mean_snaps, 0)"),
        )
    )
    shrunk_rate = expr(
        "usual + zeroifnull(try_divide((blocks - usual * snaps) * spread, noise + spread * snaps))"
    )
    with_priors = join_lookup(
        seasons_with_rates.join(career_totals, _PLAYER_KEYS, "left"),
        broadcast_summary(position_priors),
        ["position"],
    )
    return with_priors.withColumn(
        "block_rate", coalesce(clip(shrunk_rate, 0.0, MAX_BLOCK_RATE), "block_rate")
    )


def _with_expected_targets(seasons: DataFrame) -> DataFrame:
    """Add the expected targets for a wide receiver running the same routes in that season.

    The separation effect is the within-season regression slope for wide receivers, pooled across seasons and
    regularized for small samples. Players without tracking data are assumed to have average receiver separation.
    """
    receiver_baselines = (
        seasons.where("position = 'WR'")
        .groupBy("season")
        .agg(
            expr("sum(targets) / sum(routes) AS base_rate"),
            avg("avg_separation").alias("usual"),
            regr_sxy("target_rate", "avg_separation").alias("sxy"),
            regr_sxx("target_rate", "avg_separation").alias("sxx"),
        )
        .withColumn(
            "slope", expr(f"sum(sxy) OVER () / (sum(sxx) OVER () + {_SLOPE_PENALTY})")
        )
    )
    expected_rate = "greatest(base_rate + zeroifnull(slope * (avg_separation - usual)), base_rate / 2)"
    with_baselines = join_lookup(
        seasons, broadcast_summary(receiver_baselines), ["season"], "inner"
    )
    return with_baselines.withColumn("expected", expr(f"routes * {expected_rate}"))


def _estimate_block_rates(seasons: DataFrame) -> DataFrame:
    """Estimate each tight end's and back's career block rate, shrunk toward the position's rate.

    Targets are modeled as Poisson counts, and their overdispersion (``spread``) estimates the true between-player
    variance (empirical Bayes, method of moments). For wide receivers this variance is attributed entirely to
    talent, so only a position's variance in excess of theirs is attributed to blocking.
    """
    career_totals = materialize(
        seasons.where("expected > 0")
        .groupBy(*_PLAYER_KEYS)
        .agg(
            F.sum("targets").cast("double").alias("drawn"),
            F.sum("expected").alias("expected"),
        )
    )
    position_shares = broadcast_summary(
        career_totals.groupBy("position").agg(
            expr("sum(drawn) / sum(expected) AS share")
        )
    )
    residuals = join_lookup(career_totals, position_shares, ["position"]).withColumn(
        "surplus", expr("drawn - share * expected")
    )
    position_variances = (
        residuals.groupBy("position")
        .agg(
            expr(
                "greatest(sum(surplus * surplus - drawn) / sum(expected * expected), 0) AS spread"
            )
        )
        .withColumn(
            "talent_spread", expr("max(if(position = 'WR', spread, 0)) OVER ()")
        )
    )
    blocking_variance = "greatest(spread - share * share * talent_spread, 0)"
    shrunk_share = expr(
        f"share + zeroifnull(try_divide(surplus * {blocking_variance}, share + spread * expected))"
    )
    block_rate = clip(1 - shrunk_share, 0.0, MAX_BLOCK_RATE).alias("block_rate")
    blockers = residuals.where("position <> 'WR'")
    return join_lookup(
        blockers, broadcast_summary(position_variances), ["position"]
    ).select(*_PLAYER_KEYS, block_rate)
