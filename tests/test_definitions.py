"""Test that every query with an SQL definition returns the same rows as that SQL."""

import pytest

from tests.expected import assert_same_rows, run_reference_sql
from tremorline.queries.catalog import get_all_queries, get_sql_definition

QUERIES_WITH_DEFINITIONS = {
    name: query
    for name, query in get_all_queries().items()
    if get_sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    query = QUERIES_WITH_DEFINITIONS[name]
    expected = run_reference_sql(data_dir, get_sql_definition(query))
    assert expected, "the sample gives this query nothing to show"
    assert_same_rows(query(spark, data_dir), expected)
