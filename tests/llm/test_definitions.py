"""Check that corpus queries return exactly the same rows as their SQL definitions, where one exists."""

import duckdb
import pyarrow as pa
import pytest

from hashmark.definitions import get_definition
from hashmark.llm import queries
from tests.llm.corpus import SCHEMAS, get_sample_dir
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["nearest_embeddings", "near_duplicate_components", "benchmark_contamination"],
)
def test_query_matches_sql_definition(spark, name):
    data_dir = get_sample_dir("sf0.001")
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = pa.table(conn.sql(get_definition(name)))
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
