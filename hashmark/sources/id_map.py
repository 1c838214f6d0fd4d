"""Readers for the cross-platform ID map. The external source is often unavailable, so there is a CSV fallback."""

import logging
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hashmark.operators.relational import quoted
from hashmark.scratch import materialize
from hashmark.sources.schemas import PLATFORM_IDS, SchemaError

log = logging.getLogger(__name__)

CSV_NULLS = ("", "NA")
_READ_ERRORS = (PySparkException, Py4JJavaError, SchemaError)


class IdMapUnavailableError(RuntimeError):
    """Raised when neither the primary ID map source nor the CSV fallback can be read."""


class IdMap(NamedTuple):
    """The loaded ID map, its source path and, if the fallback was used, the primary source's error message."""

    rows: DataFrame
    source: str
    failure: str | None


def read_id_map(spark: SparkSession, parquet_path: str, csv_path: str) -> IdMap:
    """Read the ID map from Parquet, falling back to CSV if it is missing, corrupt or lacks its key column.

    Reads are lazy, so a corrupt page would otherwise only fail once a table is already being overwritten. Each
    source is therefore validated with one full scan. Multiline CSV files are not splittable, so the fallback
    is also rebalanced across the cluster and materialized in the same scan.
    """
    try:
        df = _force_full_scan(
            PLATFORM_IDS.check(
                spark.read.option("ignoreCorruptFiles", False).parquet(parquet_path)
            )
        )
        log.info("Read the id map from %s", parquet_path)
        return IdMap(df, parquet_path, None)
    except _READ_ERRORS as error:
        primary_error = _summarize_error(error)
    log.warning(
        "Can't read the id map at %s (%s); using %s",
        parquet_path,
        primary_error,
        csv_path,
    )
    try:
        return IdMap(
            materialize(read_id_map_csv(spark, csv_path).hint("rebalance")),
            csv_path,
            primary_error,
        )
    except _READ_ERRORS as error:
        raise IdMapUnavailableError(
            f"{parquet_path}: {primary_error}; {csv_path}: {_summarize_error(error)}"
        ) from error


def read_id_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV fallback without schema inference, so IDs remain strings and keep their leading zeros."""
    raw_df = PLATFORM_IDS.check(
        spark.read.csv(path, header=True, multiLine=True, escape='"', mode="FAILFAST")
    )
    declared_types = {field.name: field.dataType for field in PLATFORM_IDS.schema}

    def parse_column(name: str) -> Column:
        raw_col = col(quoted(name))
        return (
            when(~raw_col.isin(*CSV_NULLS), raw_col)
            .try_cast(declared_types.get(name, "string"))
            .alias(name)
        )

    return raw_df.select(*map(parse_column, raw_df.columns))


def _force_full_scan(df: DataFrame) -> DataFrame:
    df.write.format("noop").mode("overwrite").save()
    return df


def _summarize_error(error: Exception) -> str:
    """Return the first line of the root cause; the outer exceptions only report that a job was aborted."""
    return str(error).rpartition("Caused by: ")[2].strip().partition("\n")[0]
