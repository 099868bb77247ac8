"""Tests for registry operations by report ID and by title."""

import pytest
from pyspark.errors import PySparkException

from boardwright import jobs
from boardwright.operators import registry as changes
from boardwright.sources.store import TableStore
from boardwright.sources.tables import scan_registry
from tests.compare import assert_same_rows, rows_of
from tests.tables import edit, make_report, make_report_id

REPORT_SCHEMA = (
    "id string, title string, description string, content string,"
    " required_resources array<struct<url: string, alias: string>>"
)


@pytest.fixture(scope="module")
def source(make_source):
    return make_source(
        report_registry=[make_report(1, "A"), make_report(2, "B"), make_report(3, "B")],
        registry_edits=[
            edit(1, make_report_id(1).upper(), "content", "latest", "2024-02-01"),
            edit(2, make_report_id(1), "content", "earlier", "2024-01-01"),
            edit(3, make_report_id(2), "metadata", "A", "2024-01-01"),
            edit(4, make_report_id(9), "content", "lost", "2024-01-01"),
            edit(5, "abc", "metadata", "lost", "2024-01-01"),
            edit(6, None, "pin", None, "2024-01-01"),
        ],
    )


@pytest.fixture
def registry(spark, source):
    return scan_registry(spark, source)


def test_lookup_returns_every_exact_match(registry):
    assert_same_rows(
        changes.lookup_by_title(registry, "B"),
        [(make_report_id(2),), (make_report_id(3),)],
    )
    assert changes.lookup_by_title(registry, "b").isEmpty()


def test_insert_assigns_id_and_api_version(spark, registry):
    new_reports_df = spark.createDataFrame(
        [(None, "C", None, "text", [])], REPORT_SCHEMA
    ).drop("id")
    inserted_row = (
        changes.insert_reports(registry, new_reports_df).where("title = 'C'").first()
    )
    assert (len(inserted_row.id), inserted_row.api_version, inserted_row.content) == (
        36,
        1,
        "text",
    )


def test_updates_overwrite_only_target_fields_even_with_null(spark, registry):
    null_update_df = spark.createDataFrame(
        [(make_report_id(1).upper(), None, None, None, None)], REPORT_SCHEMA
    )
    for update_fn, expected in [
        (changes.update_content, ("A", "old", None)),
        (changes.update_metadata, (None, None, "old")),
    ]:
        updated_df = update_fn(registry, null_update_df)
        assert updated_df.columns == registry.columns
        assert_same_rows(
            updated_df.select("title", "description", "content"),
            [expected, *[("B", "old", "old")] * 2],
        )


def test_multiple_updates_to_same_report_are_rejected(spark, registry):
    updates_df = spark.createDataFrame(
        [(make_report_id(1), title, "", "", []) for title in "XY"], REPORT_SCHEMA
    )
    with pytest.raises(
        PySparkException, match=f"several changes to report {make_report_id(1)}"
    ):
        changes.update_metadata(registry, updates_df).collect()


def test_jobs_sharing_an_output_folder_accumulate_changes(spark, source, output):
    def read_rejected_edits():
        return rows_of(
            TableStore(spark, output).read("rejected_edits").select("edit_id", "status")
        )

    jobs.update_content(spark, source, output)
    assert read_rejected_edits() == [(4, "unknown")]
    first_run_rows = rows_of(jobs.update_metadata(spark, source, output))
    assert read_rejected_edits() == [(5, "malformed")]
    assert_same_rows(jobs.update_metadata(spark, source, output), first_run_rows)
    assert_same_rows(
        TableStore(spark, output).read("report_registry").select("title", "content"),
        [("A", "latest"), ("A", "old"), ("B", "old")],
    )
    jobs.parse_edit_ids(spark, source, output)
    assert_same_rows(
        read_rejected_edits(), [(4, "unknown"), (5, "malformed"), (6, "missing")]
    )


def test_repoint_share_is_idempotent(spark, source, output):
    for expected_count in (1, 0):
        result_df = jobs.repoint_share(
            spark, source, output, old_url="share:a", new_url="share:a2"
        )
        assert set(rows_of(result_df.select("resources", "replaced"))) == {
            ("a=share:a2", expected_count)
        }


def test_subsequent_jobs_write_only_changed_reports(spark, source, output):
    def get_registry_files():
        return set(TableStore(spark, output).read("report_registry").inputFiles())

    jobs.update_content(spark, source, output)
    initial_files = get_registry_files()
    jobs.update_metadata(spark, source, output)
    assert initial_files < get_registry_files()
    written_df = spark.read.parquet(*(get_registry_files() - initial_files))
    assert rows_of(written_df.select("id", "title")) == [(make_report_id(2), "A")]


def test_streaming_edits_start_from_batch_job_registry(spark, source, output):
    jobs.repoint_share(spark, source, output, old_url="share:a", new_url="share:a2")
    registry_df = jobs.stream_registry_edits(spark, source, output, batches=1)
    assert_same_rows(
        registry_df.select("title", "content", "resources"),
        [
            ("A", "latest", "a=share:a"),
            ("A", "old", "a=share:a2"),
            ("B", "old", "a=share:a2"),
        ],
    )
