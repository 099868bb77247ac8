"""Tests that retrying partially completed tasks does not change job results."""

import pytest
from pyspark import TaskContext

from boardwright import jobs
from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.tables import read_table
from tests.compare import assert_matches_definition, assert_same_rows, rows_of


@pytest.fixture
def flaky(spark, awkward):
    """Wrap the edge-case tables so each task's first attempt fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed by the test")

    tables = {name: read_table(spark, awkward, name) for name in SCHEMAS}
    return {
        name: df.mapInArrow(fail_first_attempt, df.schema)
        for name, df in tables.items()
    }


@pytest.mark.parametrize(
    "name", ["load_staged_lines", "export_reports", "stacked_branch_roots"]
)
def test_retries_do_not_drop_or_duplicate_rows(spark, flaky, awkward, name):
    assert_matches_definition(getattr(jobs, name)(spark, flaky), name, awkward)


def test_new_report_ids_are_stable_across_retries(spark, flaky, awkward):
    expected = rows_of(jobs.publish_reports(spark, awkward))
    assert_same_rows(jobs.publish_reports(spark, flaky), expected)
