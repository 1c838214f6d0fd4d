"""Co-locate each group's rows in one partition, so that several transformations share one shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull

from hashmark.operators.relational import drop_null_keys

ROWS_PER_TASK = 200_000
ROWS_PER_GROUP = 50_000
CROWDED_GROUPS = 1_000


def repartition_by_group(df: DataFrame, key: str) -> list[DataFrame]:
    """Repartition by ``key`` so later per-group steps need no shuffle. Return all rows in one or two DataFrames.

    Hot keys, those with more than ``ROWS_PER_GROUP`` rows, would overload a task. If there are any, they and the null
    keys go into a second, unshuffled DataFrame; with more than ``CROWDED_GROUPS`` hot keys, the input is returned
    unchanged. Group sizes are counted eagerly, and their total determines the number of partitions.
    """
    group_sizes = df.groupBy(key).agg(count("*").alias("_rows"))
    total_rows, max_group_size = group_sizes.selectExpr(
        "zeroifnull(sum(_rows))", "zeroifnull(max(_rows))"
    ).first()
    num_partitions = max(
        math.ceil(total_rows / ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    if max_group_size <= ROWS_PER_GROUP:
        return [df.repartition(num_partitions, key)]
    hot_groups = (
        drop_null_keys(group_sizes, [key])
        .where(col("_rows") > ROWS_PER_GROUP)
        .take(CROWDED_GROUPS + 1)
    )
    if len(hot_groups) > CROWDED_GROUPS:
        return [df]
    is_hot_or_null = isnull(key) | col(key).isin([group[key] for group in hot_groups])
    return [
        df.where(~is_hot_or_null).repartition(num_partitions, key),
        df.where(is_hot_or_null),
    ]
