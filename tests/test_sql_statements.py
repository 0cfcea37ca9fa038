"""Test that every job with an equivalent SQL query returns the same rows as DuckDB."""

import pytest

from tests.comparing import assert_matches_sql
from tillroll.catalog import all_jobs
from tillroll.sql_statements import sql_for

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_for(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_shared_tables(spark, data_dir, name):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(JOBS[name](spark, input_dir), sql_for(JOBS[name]), input_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(JOBS[name](spark, awkward_dir), sql_for(JOBS[name]), awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in JOBS_WITH_SQL:
        assert_matches_sql(result, sql_for(JOBS[name]), empty_dir)
    else:
        assert result.collect() == []
    assert "void" not in result.schema.simpleString()
