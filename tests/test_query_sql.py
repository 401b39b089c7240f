"""Check that every registered query with reference SQL returns the same rows as DuckDB."""

import inspect

import pytest

from marketloop.queries import registry
from tests.datasets import run_checks_concurrently
from tests.support import assert_matches_sql

QUERIES = registry.discover_queries()
REFERENCE_SQL = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, datasets):
    def compare_with_reference(name, dataset):
        sorted_df = registry.sort_for_display(
            name, QUERIES[name](spark, datasets[dataset])
        )
        assert_matches_sql(sorted_df, REFERENCE_SQL[name], datasets[dataset])

    yield from run_checks_concurrently(request, compare_with_reference)


@pytest.mark.parametrize("dataset", ["given", "rough", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if REFERENCE_SQL[name]])
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()
