"""Row numbers and moving sums over sequences that are too long for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)

from hashmark.operators.joins import join_lookup, broadcast_summary
from hashmark.operators.relational import quoted
from hashmark.scratch import materialize

ROWS_PER_BLOCK = 20_000


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    subgroups: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Number each group's rows from 1 in ``output_col``. ``order_by`` must leave no ties.

    ``subgroups`` maps additional output columns to the keys within which rows are numbered in the same order.

    Range partitioning splits the sorted rows into even partitions, dividing large groups if necessary. Rows are
    numbered within each partition, then offset by the row counts of the preceding partitions. The range boundaries
    are sampled, so the partitions are materialized once to keep the rows and the counts consistent. The output
    is in sort order.
    """
    keys_by_col = {
        column: [*group_cols, *keys]
        for column, keys in {**(subgroups or {}), output_col: ()}.items()
    }
    partitioned = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    for column, keys in keys_by_col.items():
        partitioned = partitioned.sortWithinPartitions(*keys, *order_by).withColumn(
            column, monotonically_increasing_id()
        )
    partitioned = materialize(partitioned)

    join_keys = [
        *dict.fromkeys(key for keys in keys_by_col.values() for key in keys),
        "_slice",
    ]
    sizes = partitioned.groupBy(*join_keys).agg(
        count("*").alias("_rows"), *(F.max(name).alias(name) for name in keys_by_col)
    )
    offsets = sizes.select(
        *join_keys,
        struct(*(_shift(column, keys) for column, keys in keys_by_col.items())).alias(
            "_by"
        ),
    )
    with_offsets = join_lookup(
        partitioned, broadcast_summary(offsets), join_keys, match_nulls=True
    )
    row_numbers = [
        (col(column) + col("_by")[column]).alias(column)
        for column in (output_col, *(subgroups or {}))
    ]
    return with_offsets.select(
        *map(quoted, df.drop(*keys_by_col).columns), *row_numbers
    )


def _shift(max_id_col: str, keys: Sequence[str]) -> Column:
    """Return the offset from a partition's local ids to global row numbers: the running row count minus its max id."""
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    return (
        running_count - F.max(max_id_col).over(Window.partitionBy(*keys, "_slice"))
    ).alias(max_id_col)


def with_trailing_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    row_number_col: str,
    value_col: str,
    length: int,
    output_col: str,
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add the sum of the integer column ``value_col`` over up to ``length`` rows preceding each row.

    ``row_number_col`` numbers each group's rows from 1, as :func:`with_row_number` does; the first row's sum is null.
    Groups are processed in blocks, and each block overlaps the end of the previous one.
    """
    block_size = max(block_size, length)
    primary_block = expr(f"({row_number_col} - 1) DIV {block_size}")
    last_block = expr(f"({row_number_col} - 1 + {length}) DIV {block_size}")
    block_window = Window.partitionBy(*group_cols, "_block").orderBy(row_number_col)
    return (
        df.withColumn("_block", explode(sequence(primary_block, last_block)))
        .withColumn(
            "_before",
            F.sum(value_col).over(
                block_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            output_col,
            col("_before")
            - coalesce(lag("_before", length).over(block_window), lit(0)),
        )
        .where(col("_block") == primary_block)
        .drop("_block", "_before")
    )
