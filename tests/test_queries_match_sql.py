"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from reelfold.cli import discover_queries
from reelfold.queries import sql
from tests.support import assert_same_rows, run_duckdb_sql, write_raw

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]

# Reports with a fixed set of rows, which must contain zeros or nulls when the input is empty.
FIXED_ROW_QUERIES = [
    "rejected_ratings",
    "catalog_overview",
    "join_coverage",
    "year_range_measures",
    "entity_coverage",
    "award_cohorts",
    "stream_fact_ingest",
]


def assert_query_matches_sql(spark, name, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(
        result, run_duckdb_sql(sql.statement(name), data_dir, result.columns)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_generated_tables(spark, medium_dir, name):
    assert_query_matches_sql(spark, name, medium_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", FIXED_ROW_QUERIES)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    assert_query_matches_sql(spark, name, write_raw(tmp_path))
