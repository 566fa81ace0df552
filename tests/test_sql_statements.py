"""Check every query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from shelfcast.plans import all_queries
from tests.support import assert_matches_sql, get_test_data_dir, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

pytestmark = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


def test_matches_sql_on_typical_data(spark, query):
    folder = get_test_data_dir("sf0.001")
    assert_matches_sql(query(spark, folder), get_reference_sql(query), folder)


@pytest.mark.usefixtures("nothing_is_small")
def test_matches_sql_on_edge_cases_without_broadcasts(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), get_reference_sql(query), awkward_dir)


def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)
