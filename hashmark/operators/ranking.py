"""Ranking and top-N selection within groups of any size.

A plain window function sorts each group in one task. These operators shuffle only counts, or only the top rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    log1p,
    pmod,
    signum,
    xxhash64,
)

from hashmark.operators.joins import NUM_SALTS, join_lookup

_BANDS_PER_LOG_UNIT = 64


def count_by_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    sum_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Count rows per group and non-null score as ``ties``. ``sum_cols`` maps output names to columns to sum."""
    sums = (F.sum(column).alias(name) for name, column in (sum_cols or {}).items())
    return (
        df.where(col(score_col).isNotNull())
        .groupBy(*group_cols, score_col)
        .agg(count("*").alias("ties"), *sums)
    )


def rank_score_counts(
    counts: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """Rank the output of :func:`count_by_score` by descending score.

    ``rank`` is 1 plus the number of rows with a higher score, and ``peers`` counts all scored rows in the group.
    Each additional sum column is replaced by its group total.

    Scores are ranked within narrow bands on a logarithmic scale, so the window over the whole group processes just
    one row per band.
    """
    sum_cols = counts.drop(*group_cols, score_col, "ties").columns
    score = col(score_col)
    banded = counts.withColumn(
        "_band", floor(signum(score) * log1p(F.abs(score)) * _BANDS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*group_cols)
    band_stats = (
        banded.groupBy(*group_cols, "_band")
        .agg(*(F.sum(name).alias(name) for name in ("ties", *sum_cols)))
        .select(
            *group_cols,
            "_band",
            (
                F.sum("ties").over(group_window.orderBy(desc("_band"))) - col("ties")
            ).alias("_above"),
            F.sum("ties").over(group_window).alias("peers"),
            *(F.sum(name).over(group_window).alias(name) for name in sum_cols),
        )
    )
    band_window = Window.partitionBy(*group_cols, "_band").orderBy(score.desc())
    running_counts = banded.drop(*sum_cols).withColumn(
        "_through", F.sum("ties").over(band_window)
    )
    return join_lookup(
        running_counts, band_stats, [*group_cols, "_band"], match_nulls=True
    ).select(
        *group_cols,
        score_col,
        expr("_above + _through - ties + 1 AS rank"),
        "ties",
        "peers",
        *sum_cols,
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    sum_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add the columns of :func:`rank_score_counts` to every row; ties rank 1, 1, 3 and a null score gets nulls.

    ``df`` is read more than once, so materialize it first if it is expensive to compute.
    """
    ranks = rank_score_counts(
        count_by_score(df, group_cols, score_col, sum_cols), group_cols, score_col
    )
    return join_lookup(df, ranks, [*group_cols, score_col], match_nulls=True)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: Column | int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the limit to every map task's output before the shuffle. That optimization does not apply above
    a threshold or with per-group limits, so those cases use a salted first pass instead.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if not group_cols:
        df = df.orderBy(*order_by).limit(limit)
    elif isinstance(limit, Column) or limit > threshold:
        salted_window = Window.partitionBy(
            *group_cols, pmod(xxhash64(*df.columns), lit(NUM_SALTS))
        ).orderBy(*order_by)
        df = df.withColumn(output_col, F.row_number().over(salted_window)).where(
            col(output_col) <= limit
        )
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).where(col(output_col) <= limit)
