"""Tests for publishing, previews, preview cleanup, the release cycle and report export."""

import json
import uuid
from pathlib import Path

import pytest

from boardwright import jobs
from boardwright.plans.publishing.manifest_ids import with_id
from boardwright.plans.repository.checkout import check_out
from boardwright.sources.layers import LayeredSource
from boardwright.sources.store import TableStore
from tests.compare import assert_matches_definition, assert_same_rows, rows_of, sql_rows
from tests.stops import crash_at_commit
from tests.tables import (
    RESOURCES,
    to_datetime,
    edit,
    make_event,
    make_report_files,
    manifest,
    make_report,
    make_report_id,
)

TITLES = ["A", "B", "B", "A:fix (Preview)", "A:hotfix (Preview)"]


@pytest.fixture(scope="module")
def repository(make_source):
    return make_source(
        report_registry=[
            make_report(index, title) for index, title in enumerate(TITLES)
        ],
        report_files=[
            *make_report_files("known", manifest("A", id=make_report_id(1))),
            *make_report_files("ambiguous", manifest("B")),
            *make_report_files("lower-case", manifest("a")),
            *make_report_files("quoted", manifest("Q1's sales"), source=""),
            *make_report_files("twin-1", manifest("D")),
            *make_report_files("twin-2", manifest("D")),
            *make_report_files("scaffold", manifest("A", requiredResources=[])),
            *make_report_files(
                "no-alias", manifest("E", requiredResources=[{"url": "u"}])
            ),
            *make_report_files("no-source", manifest("F"), source=None),
            *make_report_files("cut-off", manifest("G")[:-1]),
            *make_report_files("known", manifest("A"), "fixed", branch="fix"),
            *make_report_files("fresh", manifest("N"), branch="fix"),
        ],
        repo_events=[
            make_event(1, "merge", "old", "2024-01-01", ["known", "twin-1", "gone"]),
            make_event(2, "merge", "stacked", "2024-01-01", ["quoted"], base="fix"),
            make_event(3, "branch_delete", "fix", "2024-01-02"),
            make_event(4, "branch_delete", "hotfix", "2024-01-02"),
            make_event(5, "pull_request", "hotfix", "2024-01-02"),
        ],
    )


def read_stored_rows(spark, output, table, *columns):
    return rows_of(TableStore(spark, output).read(table).select(*columns or "*"))


def test_each_folder_gets_an_outcome_and_a_reason(spark, repository, output):
    registry_df = jobs.publish_reports(spark, repository, output)
    assert_same_rows(
        read_stored_rows(spark, output, "outcomes", "name", "outcome", "reason"),
        [
            ("known", "update", None),
            ("ambiguous", "conflict", "title_shared_by_reports"),
            ("lower-case", "create", None),
            ("quoted", "create", None),
            ("twin-1", "conflict", "title_shared_by_folders"),
            ("twin-2", "conflict", "title_shared_by_folders"),
            ("scaffold", "invalid", "no_resources"),
            ("no-alias", "invalid", "bad_resource"),
            ("no-source", "invalid", "no_source"),
            ("cut-off", "invalid", "bad_json"),
        ],
    )
    assert_same_rows(
        registry_df.where("change <> 'none'").select("old_id", "title", "content"),
        [(make_report_id(0), "A", "new"), (None, "a", "new"), (None, "Q1's sales", "")],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_published_registry_matches_definition(spark, request, tables):
    source = request.getfixturevalue(tables)
    registry_df = jobs.publish_reports(spark, source)
    assert_matches_definition(
        registry_df.drop("id"), "registry_after_publishing", source
    )
    id_pairs = rows_of(registry_df.select("old_id", "id"))
    assert len({new_id for _, new_id in id_pairs}) == len(id_pairs)
    assert all(
        str(uuid.UUID(new_id)) == (old_id or new_id) for old_id, new_id in id_pairs
    )


def test_publishing_is_idempotent(spark, repository, output):
    first_df, second_df = (
        jobs.publish_reports(spark, repository, output) for _ in range(2)
    )
    assert_same_rows(
        second_df.drop("old_id", "change"), rows_of(first_df.drop("old_id", "change"))
    )
    assert second_df.where("change = 'create'").isEmpty()


def test_title_recreated_after_rename_gets_new_id(spark, make_source, output):
    files = make_report_files("one", manifest("A"))
    first_id = (
        jobs.publish_reports(spark, make_source(report_files=files), output).first().id
    )
    rename_edit = edit(1, first_id, "metadata", "Renamed", "2024-01-01")
    updated_source = make_source(report_files=files, registry_edits=[rename_edit])
    jobs.update_metadata(spark, updated_source, output)
    ids = dict(
        rows_of(
            jobs.publish_reports(spark, updated_source, output).select("title", "id")
        )
    )
    assert ids["Renamed"] == first_id != ids["A"]


def test_publishing_from_checkout_matches_publishing_from_table(
    spark, awkward, tmp_path
):
    outputs = [str(tmp_path / name) for name in ("from-table", "from-tree")]
    from_table_df = jobs.publish_reports(spark, awkward, outputs[0])
    from_tree_df = jobs.publish_reports(
        spark, awkward, outputs[1], tree=check_out(spark, awkward)
    )
    assert_same_rows(from_tree_df, rows_of(from_table_df))
    assert_same_rows(
        *(read_stored_rows(spark, output, "outcomes") for output in outputs)
    )


def test_single_branch_is_published_as_previews(spark, repository):
    registry_df = jobs.publish_reports(spark, repository, preview_branch="fix")
    assert_same_rows(
        registry_df.where("change <> 'none'").select("old_id", "title", "content"),
        [
            (make_report_id(3), "A:fix (Preview)", "fixed"),
            (None, "N:fix (Preview)", "new"),
        ],
    )


def test_previews_get_links_and_do_not_modify_live_reports(spark, repository, output):
    jobs.publish_previews(spark, repository, output)
    links = dict(read_stored_rows(spark, output, "preview_links", "name", "markdown"))
    assert links.keys() == {"known", "fresh"}
    assert (
        links["known"]
        == f"| A:fix (Preview) | [Open Report](/reports/{make_report_id(3)}) |"
    )
    assert (
        dict(read_stored_rows(spark, output, "report_registry", "title", "content"))[
            "A"
        ]
        == "old"
    )


def test_only_merged_folders_are_published_and_checked_for_conflicts(
    spark, repository, output
):
    outcomes_df = jobs.publish_changed_reports(spark, repository, output).select(
        "name", "outcome"
    )
    assert_same_rows(
        outcomes_df, [("known", "update"), ("twin-1", "create"), ("gone", "missing")]
    )
    assert_same_rows(
        read_stored_rows(spark, output, "report_registry", "title", "content"),
        [("A", "new"), ("D", "new"), *((title, "old") for title in TITLES[1:])],
    )


def test_since_filters_merges_by_received_time(spark, make_source):
    source = make_source(
        report_files=[
            *make_report_files("old", manifest("A")),
            *make_report_files("late", manifest("B")),
        ],
        repo_events=[
            make_event(1, "merge", "one", "2024-01-01", ["old"]),
            make_event(
                2, "merge", "two", "2024-01-01", ["late"], received="2024-02-01"
            ),
        ],
    )
    outcomes_df = jobs.publish_changed_reports(
        spark, source, since=to_datetime("2024-02-01")
    )
    assert rows_of(outcomes_df.select("name", "outcome")) == [("late", "create")]


def test_cleanup_removes_deleted_branch_previews_idempotently(
    spark, repository, output
):
    for expected_removed in ([(make_report_id(3), "A:fix (Preview)", "fix")], []):
        assert jobs.delete_previews(spark, repository, output).count() == 4
        assert read_stored_rows(spark, output, "removed_previews") == expected_removed


def test_interrupted_release_resumes_with_assigned_ids(spark, repository, output):
    with crash_at_commit(output, 2):
        jobs.release_cycle(spark, repository, output, cycle="first")
    ids_before = dict(read_stored_rows(spark, output, "report_registry", "title", "id"))
    assert "a" in ids_before and "N:fix (Preview)" not in ids_before

    counts_df = jobs.release_cycle(spark, repository, output)
    assert_matches_definition(counts_df, "release_cycle", repository)
    assert (
        dict(read_stored_rows(spark, output, "report_registry", "title", "id"))["a"]
        == ids_before["a"]
    )

    assert_same_rows(
        jobs.release_cycle(spark, repository, output, "first"), rows_of(counts_df)
    )
    assert TableStore(spark, output).version == 3
    next_cycle_df = jobs.release_cycle(spark, repository, output, cycle="second")
    assert (
        next_cycle_df.where("stage = 'main' AND outcome = 'create'").first().total == 0
    )


def test_release_after_completed_cycle_publishes_new_reports(
    spark, make_source, output
):
    for title in ("A", "B"):
        jobs.release_cycle(
            spark,
            make_source(report_files=make_report_files("one", manifest(title))),
            output,
        )
    assert_same_rows(
        read_stored_rows(spark, output, "report_registry", "title"), [("A",), ("B",)]
    )


def test_only_changes_matching_a_path_filter_are_deployed(spark, make_source, output):
    titles = {"a+(b)*": "A", "twin": "A", "sources": "S", "docs": "D"}
    files = [
        file
        for name, title in titles.items()
        for file in make_report_files(name, manifest(title))
    ]
    source = make_source(
        report_registry=[make_report(1, "A")],
        report_files=[
            *files,
            *make_report_files("sources", manifest("S"), branch="fix"),
        ],
        repo_events=[
            *[make_event(1, "merge", "old", "2024-01-01", [*titles, "gone"])] * 2,
            make_event(2, "merge", "old", "2024-01-02", ["twin"]),
            make_event(3, "pull_request", "fix", "2024-01-02", ["sources"]),
            make_event(4, "pull_request", "main", "2024-01-02", ["twin"]),
            make_event(5, "merge", "stacked", "2024-01-02", ["twin"], base="fix"),
        ],
    )
    globs = {"a+(b)*": "**", "gone": "**", "sources": "**/*.ts?", "docs": "*.md"}
    patterns = [(name, f"reports/{name}/{glob}") for name, glob in globs.items()]
    filters_df = spark.createDataFrame(
        [*patterns * 2, ("twin", None)], "name string, pattern string"
    )
    assert_same_rows(
        jobs.deploy_registered_folders(spark, source, output, filters_df),
        [
            ("main", "a+(b)*", 1, "update", "A", make_report_id(1)),
            ("main", "twin", 2, "unregistered", None, None),
            ("main", "sources", 1, "create", "S", None),
            ("main", "docs", 1, "unregistered", None, None),
            ("main", "gone", 1, "missing", None, None),
            ("fix", "sources", 1, "create", "S:fix (Preview)", None),
        ],
    )
    assert (
        read_stored_rows(spark, output, "report_registry", "content") == [("new",)] * 3
    )
    assert read_stored_rows(spark, output, "preview_links", "branch") == [("fix",)]


@pytest.mark.parametrize(
    "before, after",
    [
        (
            '{"a": {"id": ""}, "id" : null, "b": 1.50}',
            '{"a": {"id": ""}, "id" : "X", "b": 1.50}',
        ),
        (
            r'{"\u0069d":[7],"t":"\"id\":","id":""}',
            r'{"\u0069d":"X","t":"\"id\":","id":"X"}',
        ),
        (' {\n  "title": "é"\n}\n', ' {\n  "id": "X",\n  "title": "é"\n}\n'),
        ("{ }", '{ "id": "X"}'),
    ],
)
def test_setting_id_preserves_rest_of_manifest(before, after):
    assert with_id(before, "X") == after


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_manifest_id_backfill_matches_registry_and_is_idempotent(
    spark, request, output, tables
):
    source = request.getfixturevalue(tables)
    result_df = jobs.fill_manifest_ids(spark, source, output)
    assert_matches_definition(
        result_df.drop("id", "manifest"), "manifest_id_actions", source
    )

    titles = dict(read_stored_rows(spark, output, "report_registry", "id", "title"))
    files = {row[:2]: row[2] for row in sql_rows(source, "SELECT * FROM report_files")}
    filled_rows = result_df.where("action = 'filled'").collect()
    for row in filled_rows:
        key = f"reports/{row.name}/report_metadata.json", "main"
        expected = {**json.loads(files[key]), "id": row.id}
        assert (
            json.loads(row.manifest) == expected and titles[row.id] == expected["title"]
        )
        files[key] = row.manifest
    assert (
        filled_rows
        and {row[:2]: row[2] for row in read_stored_rows(spark, output, "report_files")}
        == files
    )

    rerun_df = jobs.fill_manifest_ids(spark, LayeredSource(spark, source, [output]))
    assert rerun_df.where("action = 'filled' OR outcome = 'create'").isEmpty()


def test_export_writes_plain_files_and_lists_skipped_reports(
    spark, make_source, output
):
    source = make_source(
        report_registry=[
            make_report(1, 'é "x"', "a\r\n", None),
            make_report(2, "B", None),
        ]
    )
    for _ in range(2):
        jobs.export_reports(spark, source, output)
    files = {
        path.name: path for path in Path(output, "reports").rglob("*") if path.is_file()
    }
    assert files.keys() == {f"{make_report_id(1)}.tsx", "report_metadata.json"}
    assert files[f"{make_report_id(1)}.tsx"].read_bytes() == b"a\r\n"
    assert json.loads(files["report_metadata.json"].read_bytes()) == {
        "id": make_report_id(1),
        "title": 'é "x"',
        "description": None,
        "requiredResources": RESOURCES,
    }
    assert read_stored_rows(spark, output, "skipped_reports") == [
        (make_report_id(2), "B")
    ]


def test_export_writes_path_like_ids_to_separate_folders(spark, make_source, output):
    source = make_source(
        report_registry=[
            (unsafe_id, *make_report(1, "A")[1:]) for unsafe_id in ("..", "a/b", "a")
        ]
    )
    assert_matches_definition(
        jobs.export_reports(spark, source, output), "export_reports", source
    )
    assert len(list(Path(output, "reports").iterdir())) == 3


def test_export_deduplicates_by_folder_and_distinguishes_null_from_empty(
    spark, make_source
):
    duplicate = make_report(1, "", "", "", [])
    with_nulls = make_report(2, None, "b", None, None)
    source = make_source(
        report_registry=[duplicate, with_nulls, duplicate, make_report(3, "C", None)]
    )
    expected = [
        (make_report_id(1), "", "", "", ""),
        (make_report_id(2), None, None, "b", ""),
    ]
    assert_same_rows(jobs.export_reports(spark, source), expected)


def test_rejected_folders_and_malformed_manifests_retain_raw_text(
    spark, repository, output
):
    jobs.validate_manifests(spark, repository, output)
    rejected = dict(
        read_stored_rows(spark, output, "refused_folders", "name", "raw_manifest")
    )
    assert rejected.keys() == {"scaffold", "no-alias", "no-source", "cut-off"}
    jobs.read_manifests(spark, repository, output)
    raw = dict(read_stored_rows(spark, output, "manifests", "name", "raw_manifest"))
    assert (
        raw["cut-off"] == rejected["cut-off"] == manifest("G")[:-1]
        and raw["known"] is None
    )


def test_duplicate_json_key_uses_last_value(spark, make_source):
    raw_manifest = '{"title": "A", "requiredResources": [{"url": "old", "url": "new", "alias": "a"}]}'
    resources_df = jobs.normalize_resources(
        spark, make_source(report_files=make_report_files("one", raw_manifest))
    )
    assert rows_of(resources_df) == [("main", "one", 1, "new", "a")]
