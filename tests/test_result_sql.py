"""Every job with result SQL returns exactly what the SQL returns (DuckDB)."""

from __future__ import annotations

import pytest

from eventlens.plans import result_sql, result_sql_names
from tests.compare import assert_same
from tests.jobs import job

NAMES = result_sql_names()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, sf001, name):
    assert_same(job(name)(spark, sf001), sf001, result_sql(name))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(job(name)(spark, odd_dir), odd_dir, result_sql(name))
