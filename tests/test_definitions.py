"""Tests that every query with a SQL definition returns the same rows as that definition."""

import itertools

import pytest

from tallywire.catalog import QUERIES
from tallywire.definitions import prepend_ctes, has_sql_definition, load_sql_definition
from tests.comparison import assert_matches_sql, side_by_side

DEFINED_QUERIES = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark, spark_at_scale, small_tables, awkward_tables):
    scenarios = {
        "usual": (spark, small_tables),
        "awkward": (spark_at_scale, awkward_tables),
    }

    def compare(tables, name):
        session, data_dir = scenarios[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), data_dir, load_sql_definition(name)
        )

    with side_by_side(request, compare) as futures:
        yield futures


@pytest.mark.parametrize(
    ("tables", "name"), list(itertools.product(["awkward", "usual"], DEFINED_QUERIES))
)
def test_query_matches_sql_definition(comparisons, tables, name):
    comparisons[tables, name].result()


def test_ctes_are_prepended_in_dependency_order():
    statement = prepend_ctes("SELECT * FROM labelled_charges")
    assert statement.startswith("WITH charges AS")
    assert statement.index("timed_charges AS") < statement.index("labelled_charges AS")
