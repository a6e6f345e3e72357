"""Tests that each query with reference SQL returns the same rows as that SQL in DuckDB."""

from importlib.resources import files

import pytest

from closebell.queries import expected_sql
from closebell.queries.catalog import all_queries
from tests.comparison import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    path.name.removesuffix(".sql")
    for path in (files("closebell.queries") / "sql").iterdir()
    if path.name[0] != "_"
)


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, request, name, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        all_queries()[name](spark, data_dir), data_dir, expected_sql(name)
    )
