"""Verify that every job with a SQL definition returns exactly the result of that query."""

import pytest

from boardwright import jobs
from boardwright.definitions import has_sql_definition
from tests.compare import assert_matches_definition
from tests.together import run_concurrently

JOBS_WITH_SQL_DEFINITION = [name for name in jobs.__all__ if has_sql_definition(name)]

NON_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.crossJoin.enabled": "false",
}


def run_checks_concurrently(request, spark, source_dir):
    def check_job(name):
        assert_matches_definition(
            getattr(jobs, name)(spark, source_dir), name, source_dir
        )

    return run_concurrently(request, check_job)


@pytest.fixture(scope="module")
def sample_checks(request, spark, sample):
    return run_checks_concurrently(request, spark, sample)


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward):
    non_default_session = spark.newSession()
    for key, value in NON_DEFAULT_SPARK_CONF.items():
        non_default_session.conf.set(key, value)
    return run_checks_concurrently(request, non_default_session, awkward)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty):
    return run_checks_concurrently(request, spark, empty)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_edge_case_tables_with_non_default_conf(awkward_checks, name):
    awkward_checks[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
