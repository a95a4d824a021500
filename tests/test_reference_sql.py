"""Each query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from riskmart.catalog import QUERIES
from riskmart.plans.reference_sql import reference_sql
from tests.compare import assert_same

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf_dir, name):
    assert_same(QUERIES[name](spark, sf_dir), sf_dir, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same over the small copy of the tables with NULLs, repeated rows and keys."""
    odd = f"{data_root}/odd"
    assert_same(QUERIES[name](spark, odd), odd, SQL[name])
