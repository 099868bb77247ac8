"""Tests for publishing and exporting selected reports. All reports are synthetic."""

from pathlib import Path

import pytest

from boardwright import cli, jobs
from boardwright.plans.repository.checkout import check_out, read_checkout
from boardwright.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of
from tests.tables import make_report_files, manifest, make_report, make_report_id


@pytest.fixture(scope="module")
def source(make_source):
    return make_source(
        report_registry=[make_report(1, "A"), make_report(2, "B"), make_report(3, "C")],
        report_files=[
            *make_report_files("a", manifest("A")),
            *make_report_files("ab", manifest("B")),
            *make_report_files("a", manifest("A"), branch="fix"),
            *make_report_files("ab", manifest("B"), branch="fix"),
        ],
    )


@pytest.mark.parametrize("from_tree", [False, True])
def test_publishes_only_named_folders_and_rejects_unknown_names(
    spark, source, output, from_tree
):
    tree = check_out(spark, source) if from_tree else None
    with pytest.raises(LookupError, match="no such report: typo"):
        jobs.publish_reports(spark, source, output, tree, names=["a", "typo"])
    assert TableStore(spark, output).version == 0
    registry_df = jobs.publish_reports(spark, source, output, tree, names=["a"])
    content_by_title = dict(rows_of(registry_df.select("title", "content")))
    assert content_by_title == {"A": "new", "B": "old", "C": "old"}


def test_publishing_single_preview_writes_its_link(spark, source, output):
    options = ["--output", output, "--preview-branch", "fix", "--names", "a"]
    cli.main(["publish_reports", source, *options])
    store = TableStore(spark, output)
    [(preview_id,)] = rows_of(store.read("outcomes").select("id"))
    link = f"| A:fix (Preview) | [Open Report](/reports/{preview_id}) |"
    assert rows_of(store.read("preview_links")) == [("fix", "a", link)]


def test_exports_reports_by_url_or_id(spark, source, output):
    report_refs = [
        f"https://example.com/reports/{make_report_id(1)}/?tab=2",
        make_report_id(3).upper(),
    ]
    exported_df = jobs.export_reports(spark, source, output, report_refs)
    assert_same_rows(exported_df.select("title"), [("A",), ("C",)])
    assert {path.name for path in Path(output, "reports").iterdir()} == {
        make_report_id(1),
        make_report_id(3),
    }
    with pytest.raises(LookupError, match=make_report_id(4)):
        jobs.export_reports(spark, source, output, [make_report_id(4)])


def test_missing_checkout_path_raises_file_not_found(spark, source, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        jobs.publish_reports(spark, source, tree=str(tmp_path / "typo"))


def test_checkout_snapshot_ignores_later_file_changes(spark, tmp_path):
    file_path = tmp_path / "reports/a/a.tsx"
    file_path.parent.mkdir(parents=True)
    file_path.write_text("before")
    files_df = read_checkout(spark, str(tmp_path))
    file_path.write_text("after")
    assert rows_of(files_df.select("content")) == [("before",)]
