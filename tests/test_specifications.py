"""Tests that each query with a SQL specification exactly matches that SQL's results."""

import pytest

from statmarts.catalog import get_all_queries, get_reference_sql
from statmarts.runtime.session import run_concurrently
from tests.comparing import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SPEC = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]
QUERIES_WITHOUT_SPEC = [name for name in QUERIES if name not in QUERIES_WITH_SPEC]


@pytest.mark.parametrize("name", QUERIES_WITH_SPEC)
def test_query_matches_reference_sql(
    spark, small_source, awkward_source, empty_source, name
):
    query = QUERIES[name]

    def check_source(source):
        try:
            assert_matches_sql(query(spark, source), get_reference_sql(query), source)
        except Exception as error:
            error.add_note(f"The source was {source}.")
            raise

    run_concurrently(spark, check_source, [small_source, awkward_source, empty_source])


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_returns_no_rows_for_empty_source(spark, empty_source, name):
    assert QUERIES[name](spark, empty_source).isEmpty()
