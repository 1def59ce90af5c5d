"""Every job that has reference SQL returns exactly the SQL's rows.

The SQL runs in DuckDB over the same Parquet tables; rows are compared as multisets, with
doubles to nine places. The jobs run on the sf0.01 tables and on the small tables with
nulls, repeated rows and repeated keys.
"""

import pytest

from ridership.plans.reference_sql import reference_sql
from tests.compare import compare

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, sf001, name):
    assert compare(spark, sf001, name, SQL[name]) is None


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert compare(spark, odd, name, SQL[name]) is None
