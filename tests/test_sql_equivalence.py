"""Tests that each named query matches its reference SQL, where one exists."""

import pytest

from edgewise.queries import named_queries
from tests.support import assert_matches_sql, rows, get_reference_sql

QUERIES_WITH_SQL = [name for name in named_queries() if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, small_dir), small_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data_with_salting_and_non_utc_time_zone(
    spark, odd_dir, as_if_large, configure, name
):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    assert_matches_sql(
        named_queries()[name](spark, odd_dir), odd_dir, get_reference_sql(name)
    )
