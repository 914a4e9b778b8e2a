"""Tests that each query with a reference SQL statement returns the same result as that SQL."""

import pytest

from kernelframe.queries import algebra, clustering, inputs, kernels, scores
from tests.support import assert_matches_sql, get_physical_plan

WITH_SQL = [
    pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
    for module in (algebra, clustering, inputs, kernels, scores)
    for name, query in vars(module).items()
    if callable(query) and hasattr(module, f"{name.upper()}_SQL")
]


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_matches_sql_on_edge_cases_without_cross_join(spark, tables, query, sql):
    result_df = query(spark, tables.folder)
    assert_matches_sql(result_df, sql, tables.folder)
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_matches_sql_on_supplied_tables(spark, supplied, query, sql):
    data_dir = supplied("sf0.001").folder
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
