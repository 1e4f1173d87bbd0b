"""Every job with reference SQL returns the same rows as DuckDB does."""

import pytest

from salesmart import jobs
from salesmart.oracle import oracle_queries
from tests.compare import assert_same_rows, duck, run_sql

CASES = sorted(n for n in oracle_queries() if hasattr(jobs, n))


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql(spark, sf001, name):
    expected = run_sql(duck(sf001), oracle_queries()[name])
    assert_same_rows(getattr(jobs, name)(spark, sf001), expected)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    """The same on a copy of the tables with extra NULLs, repeated rows and repeated keys."""
    expected = run_sql(duck(odd), oracle_queries()[name])
    assert_same_rows(getattr(jobs, name)(spark, odd), expected)
