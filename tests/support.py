"""Helpers for building test feeds and comparing Spark results with reference SQL."""

import math
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hashmark.session import run_concurrently, session_settings
from hashmark.sources import schemas

FEEDS = {
    feed.name: feed for feed in vars(schemas).values() if isinstance(feed, schemas.Feed)
}

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "struct<status string, notes string>": pa.struct(
        {"status": pa.string(), "notes": pa.string()}
    ),
}

# Disable auto-broadcast and AQE coalescing so small tables shuffle into multiple partitions, as large ones would.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(hours: float) -> datetime:
    """Return the timestamp the given number of hours after 2025-09-01 00:00 UTC."""
    return datetime(2025, 9, 1, tzinfo=UTC) + timedelta(hours=hours)


def build_feed_table(feed_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the feed's declared schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), _ddl_to_arrow_schema(FEEDS[feed_name].ddl))


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = _ddl_to_arrow_schema(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def write_feeds(output_dir: Path, **rows_by_feed: Iterable[Mapping[str, Any]]) -> str:
    """Write every feed to a directory as Parquet and return its path. Omitted feeds are written as empty tables."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in FEEDS.keys() | rows_by_feed.keys():
        pq.write_table(
            build_feed_table(name, rows_by_feed.get(name, [])),
            output_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the feeds in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in FEEDS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(conn.sql(sql))


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    arrow_table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for left, right in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert left == right or all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_query_matches(
    spark: SparkSession,
    query: Callable[[SparkSession, str], DataFrame],
    reference_sql: str,
    datasets: Mapping[str, str],
) -> None:
    """Assert that a query matches its SQL on sample, edge-case and empty feeds, run concurrently in separate sessions."""

    def check_dataset(dataset: str) -> None:
        session = spark.newSession()
        expected = run_sql(reference_sql, datasets[dataset])
        assert (
            len(expected) > 0 or dataset == "empty"
        ), f"the {dataset} feeds give no rows to compare"
        try:
            with session_settings(
                session, FORCE_SHUFFLE_CONF if dataset == "awkward" else {}
            ):
                assert_same_rows(query(session, datasets[dataset]), expected)
        except Exception as error:
            error.add_note(f"on the {dataset} feeds")
            raise

    run_concurrently(spark, check_dataset, ["small", "awkward", "empty"])


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in re.findall(r"(\w+) (\w+(?:<.*?>)?)", ddl)
        }
    )


def _get_column_types(arrow_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, re.sub(r"[\[<].*", "", str(field.type)))
        for field in arrow_table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares doubles last, so floating-point error cannot reorder otherwise distinct rows."""
    null_safe_keys = [
        (value is not None, str(value) if isinstance(value, list | dict) else value)
        for value in row
    ]
    exact_keys = [
        (True, 0.0) if isinstance(value, float) else key
        for value, key in zip(row, null_safe_keys)
    ]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else round(v, 7))
        for v in row
        if isinstance(v, float)
    ]
    return *exact_keys, *float_keys


def _values_match(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
