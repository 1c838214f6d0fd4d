"""Filters, projections and unions that several jobs share."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, from_json, inline, least, lit, sequence
from pyspark.sql.types import DecimalType

COPIES_PER_CHUNK = 10_000


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier. Column names in feeds may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any key is null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))


def drop_columns_with_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Drop every column whose name ends in ``suffix``."""
    return df.drop(*(name for name in df.columns if name.endswith(suffix)))


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    source_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast exactly the columns in ``schema``, in order. ``source_cols`` maps output names to input names."""
    source_cols = source_cols or {}
    return df.selectExpr(
        *(
            f"CAST({quoted(source_cols.get(name, name))} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def decimals_to_doubles(df: DataFrame) -> DataFrame:
    """Cast decimal columns, used for exact sums, to double as the last step before a result is published."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_rows(rows: Iterable[Mapping[str, Any]], schema: str) -> Column:
    """Build a generator column of a few literal rows, typed by a schema such as ``"position string, demand int"``."""
    return inline(from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>"))


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a DataFrame from a few literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(literal_rows(rows, schema))


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large counts are split into chunks and repartitioned across the cluster before they are exploded.
    """
    count = col(count_col)
    chunks = df.where(count > 0).withColumn(
        "_start", explode(sequence(lit(0), count - 1, lit(chunk_size)))
    )
    copy_indices = sequence(lit(1), least(count - col("_start"), lit(chunk_size)))
    repartitioned = chunks.repartition(*map(quoted, chunks.columns))
    return repartitioned.withColumn("_copy", explode(copy_indices)).drop(
        count_col, "_start", "_copy"
    )
