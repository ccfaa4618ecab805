"""Every job with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from crmstar.plans import jobs
from crmstar.plans.oracle import available, reference_sql

from compare import assert_same, duck_connection

# Lookups are covered through the models that join them.
NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, duck, reference_sql(name), name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name):
    """The small extract with NULLs, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, duck_odd, reference_sql(name), name)
