"""Results are unchanged when tasks fail midway and are retried with a different row order."""

import pytest
from pyspark import TaskContext

from boardwright.llm.duplicate_jobs import repeated_passages
from boardwright.llm.token_jobs import packing_layout, token_file_index
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, random_text


@pytest.mark.parametrize("job", [packing_layout, token_file_index, repeated_passages])
def test_results_are_deterministic_under_task_retry(spark, job):
    def fail_once(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from batches
            raise OSError("failed by the test")
        yield from (batch[::-1] for batch in batches)

    rows = [(n, random_text(n % 30, 20 + 7 * n)) for n in range(40)]
    docs_df = documents(spark, rows).select("doc_id", "text")
    flaky_df = docs_df.mapInArrow(fail_once, docs_df.schema)
    assert_same_rows(
        job(spark, {"documents": flaky_df}), rows_of(job(spark, {"documents": docs_df}))
    )
