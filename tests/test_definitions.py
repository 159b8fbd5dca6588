"""Test that each query returns the same result as its SQL definition."""

import pytest

from tests.comparison import assert_matches_sql
from tillhouse.cli import discover_queries
from tillhouse.definitions import get_sql_definition

QUERIES = discover_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, name, sample_data, odd_data, empty_data):
    query = QUERIES[name]
    assert_matches_sql(
        spark, query, get_sql_definition(query), sample_data, odd_data, empty_data
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_has_same_schema_on_edge_case_and_empty_input(
    spark, name, odd_data, empty_data
):
    edge_case_result, empty_result = (
        QUERIES[name](spark, data_dir).toArrow() for data_dir in (odd_data, empty_data)
    )
    assert edge_case_result.num_rows > 0
    assert (edge_case_result.schema.names, edge_case_result.schema.types) == (
        empty_result.schema.names,
        empty_result.schema.types,
    )
