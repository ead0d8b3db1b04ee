"""Compare each catalog query with its reference SQL."""

import pytest

from tests.support import assert_matches_sql, get_sample_data_dir
from tickerloom.queries.catalog import get_all_queries, get_query_sql

QUERIES = get_all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, name):
    data_dir = get_sample_data_dir("sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_edge_case_data_without_cross_joins(
    spark, as_if_large, executed_plans, odd_folder, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_folder), get_query_sql(QUERIES[name]), odd_folder
    )
    for plan in executed_plans:
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_folder, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_folder), get_query_sql(QUERIES[name]), empty_folder
    )


@pytest.mark.parametrize(
    "name", [name for name in WITHOUT_SQL if name != "full_refresh"]
)
def test_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
