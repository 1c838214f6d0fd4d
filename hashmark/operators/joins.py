"""Join and broadcast helpers that handle skewed keys."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, pmod, sequence
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hashmark.operators.relational import drop_null_keys, quoted, union_by_name
from hashmark.scratch import Materializer, materialize

BROADCAST_BYTES = 32 * 2**20
SUMMARY_ROWS = 10_000
NUM_SALTS = 64

_BYTES_PER_FIELD = 16


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table on shared key columns, in a way that lets Spark split skewed partitions.

    Adaptive query execution splits a skewed partition only if both sides of the join come directly from a
    shuffle. A lookup that was just aggregated by the same keys doesn't: Spark reuses its partitioning, and
    a single task processes the hot key. Null-safe equality hashes differently and so forces a separate shuffle
    of the lookup, which also lets Spark broadcast it based on its runtime size. For the same reason, materialize
    the result before joining it on the same keys again.
    """
    if not match_nulls:
        lookup = drop_null_keys(lookup, keys)
        if how in ("inner", "left_semi"):
            df = drop_null_keys(df, keys)
    existing_cols = {name.lower() for name in (*df.columns, *lookup.columns)}
    key_aliases = dict(
        zip(
            keys,
            (
                name
                for index in count()
                if (name := f"_lookup_{index}") not in existing_cols
            ),
        )
    )
    condition = F.expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: str, suffix: str, match_nulls: bool = False
) -> DataFrame:
    """Left join on a key that may repeat on both sides. Conflicting column names in ``right`` get ``suffix``.

    Spark can split skewed partitions only on the left side of a left join, so this unions an inner join, where it
    can split either side, with the unmatched rows.
    """
    left_cols = {name.lower() for name in left.columns} - {key.lower()}
    right = right.withColumnsRenamed(
        {name: name + suffix for name in right.columns if name.lower() in left_cols}
    )
    matched = join_lookup(left, right, [key], "inner", match_nulls)
    unmatched = join_lookup(
        left, right.select(key).distinct(), [key], "left_anti", match_nulls
    )
    return union_by_name([matched, unmatched])


def fits_broadcast(df: DataFrame) -> bool:
    """Eagerly check whether ``df`` fits the broadcast limit. Return False if the session disables broadcasts."""
    if df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = " + ".join(
        _size_in_bytes_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    return df.selectExpr(f"zeroifnull(sum({row_bytes}))").first()[0] <= BROADCAST_BYTES


def broadcast_if_small(
    lookup: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it is small enough.

    Spark estimates an aggregate of a large table to be large. By the time runtime statistics show otherwise, it has
    already shuffled the other side of the join.
    """
    materialized = materializer(lookup)
    return broadcast(materialized) if fits_broadcast(materialized) else materialized


def broadcast_summary(summary: DataFrame) -> DataFrame:
    """Like :func:`broadcast_if_small`, for narrow tables expected to be small, such as one row per season and position.

    Up to ``SUMMARY_ROWS`` rows are inlined in the query plan, so nothing is materialized and the large side is never
    shuffled on a low-cardinality key.
    """
    arrow_table = summary.limit(SUMMARY_ROWS + 1).toArrow()
    if len(arrow_table) > SUMMARY_ROWS:
        return broadcast_if_small(summary)
    return broadcast(summary.sparkSession.createDataFrame(arrow_table, summary.schema))


def join_variants(
    df: DataFrame, variants: DataFrame, key: str, row_id_col: str
) -> DataFrame:
    """Join each row to every matching variant on a low-cardinality ``key``.

    The variants are broadcast if they fit. Otherwise the join is salted: variants are replicated for every salt,
    and each row is assigned a salt by hashing ``row_id_col``.
    """
    if fits_broadcast(variants):
        return df.join(broadcast(variants), key)
    salted = df.withColumn("_salt", pmod(F.hash(row_id_col), lit(NUM_SALTS)))
    replicated = variants.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def _size_in_bytes_sql(expr: str, kind: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of ``expr`` in bytes."""
    terms = []
    if isinstance(kind, StringType | BinaryType):
        terms = [f"zeroifnull(octet_length({expr}))"]
    elif isinstance(kind, StructType):
        terms = [
            _size_in_bytes_sql(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in kind
        ]
    elif isinstance(kind, ArrayType):
        terms = [
            f"zeroifnull(aggregate({expr}, 0L, (total, item) -> total + {_size_in_bytes_sql('item', kind.elementType)}))"
        ]
    elif isinstance(kind, MapType):
        accessors = {"map_keys": kind.keyType, "map_values": kind.valueType}
        terms = [
            _size_in_bytes_sql(f"{accessor}({expr})", ArrayType(dtype))
            for accessor, dtype in accessors.items()
        ]
    return " + ".join([f"{_BYTES_PER_FIELD}L", *terms])
