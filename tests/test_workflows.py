"""Tests for workflows in which jobs read the output of upstream jobs."""

import pytest

from boardwright import jobs
from boardwright.cli import main
from boardwright.sources.layers import LayeredSource
from tests.compare import assert_same_rows, rows_of
from tests.tables import make_order_line, make_order, make_report, make_report_id


def test_publish_clears_changed_and_unpublished_drift_statuses(spark, sample, output):
    def get_statuses(source):
        return {row.status for row in jobs.registry_drift(spark, source).collect()}

    assert get_statuses(sample) >= {"changed", "unpublished"}
    jobs.publish_reports(spark, sample, output)
    assert get_statuses(LayeredSource(spark, sample, [output])) == {
        "in_sync",
        "conflict",
        "unmanaged",
    }


def test_cleanup_removes_stale_previews_of_deleted_branches(spark, sample, output):
    expected = rows_of(jobs.stale_previews(spark, sample).where("reason <> 'deleted'"))
    jobs.delete_previews(spark, sample, output)
    assert_same_rows(
        jobs.stale_previews(spark, LayeredSource(spark, sample, [output])), expected
    )


def test_cli_sales_kpis_include_loaded_staged_lines(spark, make_source, tmp_path):
    source = make_source(
        sales_orders=[make_order(7)],
        order_details=[make_order_line(7, price=100)],
        staged_details=[
            (1, *make_order_line(" 7 ", "1", price=50)),
            (2, *make_order_line("n/a", "1")),
        ],
    )
    loaded_path = str(tmp_path / "loaded")
    result_path = str(tmp_path / "result")
    main(["load_staged_lines", source, "--output", loaded_path])
    main(["sales_kpis", source, "--after", loaded_path, "--save", result_path])
    assert rows_of(spark.read.parquet(result_path)) == [(150.0, 1, 150.0, 1)]


def test_export_publish_round_trip_preserves_reports(spark, make_source, output):
    source = make_source(report_registry=[make_report(1, 'é "x"', "a\r\n", None)])
    jobs.export_reports(spark, source, output)
    registry = jobs.publish_reports(spark, source, tree=output)
    assert rows_of(registry.drop("old_id")) == [
        ('é "x"', make_report_id(1), "update", None, "a\r\n", 1, "a=share:a")
    ]


def test_layered_source_raises_on_missing_job_output(spark, sample, output):
    with pytest.raises(FileNotFoundError, match="no job has stored"):
        LayeredSource(spark, sample, [output])
