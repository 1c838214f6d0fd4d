"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so there is no hash ring to store or
distribute. Growing from n to m shards moves a fraction 1 - n/m of the rows, and only into the new shards.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from hashmark.operators.sequences import with_row_number
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Multiplier of the 64-bit linear congruential generator specified by the algorithm.
_LCG_MULTIPLIER = 2862933555777941757


def assign_shards(
    df: DataFrame, key_col: str, num_shards: int, shard_col: str = "shard"
) -> DataFrame:
    """Add each row's shard id, from 0 to ``num_shards - 1``, as ``shard_col`` without a shuffle.

    Integer keys are used directly, so the result matches other implementations of the algorithm. Other keys,
    including empty and long ones, are first hashed in full with xxHash64. Equal keys and duplicate rows share a
    shard, and null keys go to shard 0. An existing ``shard_col`` is replaced and all other columns pass through.
    Empty input produces empty output.
    """
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"the number of shards must be a positive 32-bit integer, not {num_shards}"
        )

    def compute_shard_ids(keys: pa.Array) -> pa.Array:
        return pa.array(
            jump_hash(keys.fill_null(0).to_numpy().view(np.uint64), num_shards),
            pa.int32(),
        )

    is_integral = isinstance(df.select(key_col).schema[0].dataType, IntegralType)
    numeric_key = (
        col(key_col).cast("long")
        if is_integral
        else when(col(key_col).isNotNull(), xxhash64(key_col))
    )
    return df.withColumn(shard_col, arrow_udf(compute_shard_ids, "int")(numeric_key))


def assign_slots(df: DataFrame, key_col: str, shard_col: str = "shard") -> DataFrame:
    """Add ``slot``, a contiguous zero-based row number within each shard, ordered by ``key_col``.

    Each shard is numbered in slices rather than by a single task. Null keys sort first, and rows with equal keys
    get consecutive slots in nondeterministic order. An existing ``slot`` column is replaced and all others pass
    through.
    """
    packed = df.drop("slot").select(
        col(shard_col).alias("shard"),
        col(key_col).alias("key"),
        # Tiebreaker that lets the rows of a hot key be split across slices.
        spark_partition_id().alias("origin"),
        struct("*").alias("row"),
    )
    numbered = with_row_number(packed, ["shard"], ["key", "origin"], "number")
    return numbered.select("row.*", (col("number") - 1).alias("slot"))


def write_shards(df: DataFrame, key_col: str, num_shards: int, path: str) -> None:
    """Write ``df`` as Parquet partitioned by ``shard`` to ``path``, which must not already exist.

    The rebalance hint produces one file for a small shard and splits a large shard across many tasks.
    """
    assign_shards(df, key_col, num_shards).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each unsigned 64-bit key: its last pseudo-random jump below ``num_shards``."""
    shard_ids = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * _LCG_MULTIPLIER + 1
        next_shards = (
            (shard_ids[active] + 1) * (2.0**31 / ((keys >> 33) + 1))
        ).astype(np.int64)
        in_range = next_shards < num_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = next_shards[in_range]
    return shard_ids
