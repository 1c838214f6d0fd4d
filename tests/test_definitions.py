"""Check that every query with a SQL definition returns the same rows as that definition."""

import pytest

from hashmark.definitions import get_definition, has_definition
from hashmark.query_index import all_queries
from tests.support import assert_query_matches


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if has_definition(name)]
)
def test_query_matches_sql_definition(spark, datasets, name):
    assert_query_matches(spark, all_queries()[name], get_definition(name), datasets)
