"""Tests that every query handles empty input tables."""

import pytest

from tallywire.catalog import QUERIES
from tallywire.definitions import has_sql_definition, load_sql_definition
from tests.comparison import assert_matches_sql, assert_rows, side_by_side


@pytest.fixture(scope="module")
def runs(request, spark, empty_tables):
    def check_query(name):
        result_df = QUERIES[name](spark, empty_tables)
        if has_sql_definition(name):
            assert_matches_sql(result_df, empty_tables, load_sql_definition(name))
        elif name == "revenue_forecast":
            assert_rows(result_df.drop("hour_start"), [(0.0, 0.0)] * 168)
        else:
            assert_rows(result_df, [])

    with side_by_side(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(runs, name):
    runs[(name,)].result()
