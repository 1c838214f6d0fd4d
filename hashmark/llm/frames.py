"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

_HASH_RANGE = 2**62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def with_struct_fields(
    df: DataFrame, struct: Column, names: Iterable[str]
) -> DataFrame:
    """Add struct fields as columns, evaluating the struct once. Existing columns with the same names are replaced."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def explode_range(count: Column | int) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``."""
    return explode(sequence(lit(0).cast("long"), lit(count) - 1))


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, independently of partitioning. Input rows must be distinct.

    Rows are counted first so that tasks can prefilter by hash instead of each sending ``max_rows`` rows.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_HASH_RANGE))
    fraction = min(1, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.where(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )
