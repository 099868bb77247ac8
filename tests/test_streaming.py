"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from boardwright import jobs
from boardwright.sources.store import TableStore
from boardwright.sources.tables import scan_registry
from boardwright.streaming.bursts import maintain_push_bursts
from boardwright.streaming.delays import maintain_order_delays
from boardwright.streaming.deployments import maintain_deployments
from boardwright.streaming.feeds import read_feed
from boardwright.streaming.orders import maintain_daily_orders
from boardwright.streaming.previews import maintain_live_previews
from boardwright.streaming.registry import maintain_registry
from boardwright.streaming.unmatched import (
    flush_pending_lines,
    maintain_unmatched_lines,
)
from tests.compare import assert_matches_definition, assert_same_rows, rows_of, sql_rows
from tests.stops import crash_at_commit
from tests.tables import (
    to_datetime,
    edit,
    make_event,
    make_report_files,
    make_order_line,
    manifest,
    make_order,
    make_report,
    make_report_id,
    write_table,
)
from tests.together import run_concurrently

STREAMING_JOBS = [name for name in jobs.__all__ if name.startswith("stream_")]


class ManualStreamSource:
    """File-based streaming source that tests write input rows to on demand."""

    def __init__(self, spark, root):
        self._spark = spark
        self._root = root
        self._deliveries = 0

    def stream(self, table, **options):
        (self._root / table).mkdir(parents=True)
        return read_feed(self._spark, str(self._root / table), table, **options)

    def deliver(self, writer, **tables):
        self._deliveries += 1
        for table, rows in tables.items():
            write_table(self._root / table / f"{self._deliveries}.parquet", table, rows)
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query


@pytest.fixture
def inbox(spark, tmp_path):
    return ManualStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


@pytest.fixture(scope="module")
def resumed_streams(request, spark, awkward, tmp_path_factory):
    """Crash and resume each job twice, returning futures of (output path, result) by job name."""
    root = tmp_path_factory.mktemp("streams")

    def crash_and_resume(name):
        job = getattr(jobs, name)
        output = str(root / name)
        with crash_at_commit(output, 2):
            job(spark, awkward, output, batches=4)
        with crash_at_commit(output, 3, just_after=True):
            job(spark, awkward, output, batches=4)
        return output, job(spark, awkward, output, batches=4)

    return run_concurrently(request, crash_and_resume)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_output_is_exactly_once_with_crashes_before_and_after_commit(
    spark, awkward, resumed_streams, name
):
    output, result_df = resumed_streams[name].result()
    assert_matches_definition(result_df, name, awkward)

    store = TableStore(spark, output)
    assert store.progress["batch"] == 3
    if name == "stream_daily_orders":
        invalid = (
            "SELECT * FROM sales_orders WHERE order_id IS NULL OR order_date IS NULL"
        )
        assert_same_rows(
            spark.read.parquet(f"{output}/rejected_orders"), sql_rows(awkward, invalid)
        )
    if name == "stream_registry_edits":
        invalid = jobs.parse_edit_ids(spark, awkward).where("status <> 'known'")
        assert_same_rows(
            store.read("rejected_edits").select(invalid.columns), rows_of(invalid)
        )


def test_resumed_replay_keeps_original_batch_boundaries(spark, awkward, output):
    with crash_at_commit(output, 2):
        jobs.stream_sales_kpis(spark, awkward, output, batches=2)
    result_df = jobs.stream_sales_kpis(spark, awkward, output, batches=5)
    assert_matches_definition(result_df, "stream_sales_kpis", awkward)


def test_late_push_merges_adjacent_bursts(inbox, store):
    def make_push(event_id, minute, *folders):
        return make_event(
            event_id, "pull_request", "fix", f"2024-01-01 10:{minute:02d}", folders
        )

    def read_bursts():
        return store.read("push_bursts").selectExpr(
            "minute(started_at)", "pushes", "deploys_saved"
        )

    writer = maintain_push_bursts(inbox.stream("repo_events"), store)
    inbox.deliver(
        writer,
        repo_events=[
            make_push(1, 5, "a"),
            make_push(2, 35, "a", "b"),
            make_push(3, 51),
        ],
    )
    assert_same_rows(read_bursts(), [(5, 1, 0), (35, 1, 0), (51, 1, 0)])
    inbox.deliver(writer, repo_events=[make_push(4, 20, "b"), make_push(1, 5, "a")])
    assert_same_rows(read_bursts(), [(5, 3, 2), (51, 1, 0)])


def test_late_events_are_applied_in_event_time_order(inbox, store):
    def make_day_event(day, kind, *folders):
        return make_event(day, kind, "fix", f"2024-01-{day:02d}", folders)

    def read_previews():
        return store.read("live_previews").select("name", "deploys")

    writer = maintain_live_previews(inbox.stream("repo_events"), store)
    pushes = [
        make_day_event(1, "pull_request", "a", "b"),
        make_day_event(9, "pull_request", "a"),
    ]
    inbox.deliver(writer, repo_events=pushes)
    assert_same_rows(read_previews(), [("a", 2), ("b", 1)])
    inbox.deliver(writer, repo_events=[make_day_event(5, "branch_delete")])
    assert_same_rows(read_previews(), [("a", 1)])
    inbox.deliver(
        writer,
        repo_events=[
            make_day_event(2, "pull_request", "b"),
            make_day_event(6, "pull_request", "a"),
        ],
    )
    assert_same_rows(read_previews(), [("a", 2)])


def test_alerts_wait_for_lagging_stream_and_expired_orders_are_evicted(inbox, store):
    def read_unmatched_order_ids():
        return sorted(
            order_id for order_id, *_ in rows_of(store.read("unmatched_lines"))
        )

    streams = inbox.stream("sales_orders"), inbox.stream("order_details")
    writer = maintain_unmatched_lines(*streams, store)
    order_lines = [
        make_order_line(1, loaded="2024-01-01"),
        make_order_line(2, loaded="2024-01-01"),
        make_order_line(3, loaded="2024-01-20"),
    ]
    inbox.deliver(writer, order_details=order_lines)
    assert read_unmatched_order_ids() == []

    orders = [
        make_order(1, loaded="2024-01-02"),
        make_order(2, loaded="2024-01-02 00:00:01"),
    ]
    inbox.deliver(writer, sales_orders=[*orders, make_order(4, loaded="2024-01-19")])
    assert read_unmatched_order_ids() == [2]
    assert rows_of(store.read("recent_orders").select("last_at")) == [
        (to_datetime("2024-01-19"),)
    ]

    inbox.deliver(writer, order_details=[make_order_line(4, loaded="2024-01-20")])
    for _ in range(2):
        flush_pending_lines(store)
    assert read_unmatched_order_ids() == [2, 3]


def test_out_of_order_file_is_counted_even_when_a_week_late(inbox, store):
    writer = maintain_order_delays(inbox.stream("sales_orders"), store)
    inbox.deliver(
        writer, sales_orders=[make_order(0, "2023-01-10", loaded="2024-01-10")]
    )
    for day in (10, 2):
        orders = [make_order(day, "2024-01-01", loaded=f"2024-01-{day:02d}")]
        assert (
            inbox.deliver(writer, sales_orders=orders).lastProgress["stateOperators"]
            == []
        )
    assert_same_rows(
        store.read("order_delays").selectExpr(
            "day(day)", "received", "late", "most_days_late"
        ),
        [(2, 1, 0, 1), (10, 2, 2, 365)],
    )


def test_backlog_is_processed_in_bounded_batches_without_state_operators(
    inbox, store, tmp_path
):
    writer, _ = maintain_daily_orders(
        inbox.stream("sales_orders", max_batch_bytes=1), store
    )
    late_orders = [
        make_order(1, loaded="2024-02-01"),
        make_order(2, loaded="2024-02-01"),
    ]
    write_table(tmp_path / "inbox/sales_orders/0.parquet", "sales_orders", late_orders)
    query = inbox.deliver(
        writer, sales_orders=[make_order(1), late_orders[1], make_order(3)]
    )
    assert store.progress["batch"] == 1 and query.lastProgress["stateOperators"] == []
    assert rows_of(store.read("daily_orders").select("orders", "late_orders")) == [
        (3, 1)
    ]


def test_stale_edit_is_ignored_even_after_another_job_updates_registry(
    spark, make_source, inbox, output
):
    source = make_source(report_registry=[make_report(1, "A")])
    edits = inbox.stream("registry_edits")

    def rename_report(edit_id, title, edited_at):
        writer = maintain_registry(
            edits, scan_registry(spark, source), TableStore(spark, output)
        )
        title_edit = edit(edit_id, make_report_id(1), "metadata", title, edited_at)
        inbox.deliver(writer, registry_edits=[title_edit])

    rename_report(1, "Newer", "2024-02-01")
    jobs.repoint_share(spark, source, output, old_url="share:a", new_url="share:b")
    rename_report(2, "Older", "2024-01-01")
    registry = TableStore(spark, output).read("report_registry")
    assert rows_of(registry.select("title", "required_resources.url")) == [
        ("Newer", ["share:b"])
    ]


def test_registry_tracks_branch_push_merge_and_delete(spark, make_source, inbox, store):
    def make_day_event(day, kind, *folders):
        return make_event(day, kind, "fix", f"2024-01-{day:02d}", folders)

    def read_reports():
        return store.read("report_registry").select("title", "content")

    draft_files = make_report_files("a", manifest("A"), "draft", branch="fix")
    source = make_source(
        report_registry=[make_report(1, "A")], report_files=draft_files
    )
    writer = maintain_deployments(inbox.stream("repo_events"), source, store)
    inbox.deliver(writer, repo_events=[make_day_event(1, "pull_request", "a")])
    assert_same_rows(read_reports(), [("A", "old"), ("A:fix (Preview)", "draft")])

    titles = {
        "a": "A",
        "twin": "B",
        "unchanged twin": "B",
        "impostor": "C:fix (Preview)",
    }
    merged_files = [
        file
        for name, title in titles.items()
        for file in make_report_files(name, manifest(title))
    ]
    write_table(
        Path(source, "report_files.parquet"), "report_files", draft_files + merged_files
    )
    merge_event = make_day_event(3, "merge", "a", "twin", "impostor")
    inbox.deliver(writer, repo_events=[merge_event, make_day_event(4, "branch_delete")])
    inbox.deliver(
        writer, repo_events=[merge_event, make_day_event(2, "pull_request", "a")]
    )
    assert_same_rows(read_reports(), [("A", "new")])
    assert_same_rows(
        store.read("deployments").select("batch", "name", "outcome", "matched_id"),
        [
            (0, "a", "create", None),
            (1, "a", "update", make_report_id(1)),
            (1, "twin", "conflict", None),
            (1, "unchanged twin", "conflict", None),
            (1, "impostor", "invalid", None),
        ],
    )


def test_title_conflicts_are_detected_across_batches(make_source, inbox, store):
    def deliver_merge(event_id, titles, *folders):
        files = [
            file
            for name, title in titles.items()
            for file in make_report_files(name, manifest(title))
        ]
        write_table(Path(source, "report_files.parquet"), "report_files", files)
        inbox.deliver(
            writer,
            repo_events=[make_event(event_id, "merge", "fix", "2024-01-01", folders)],
        )

    source = make_source()
    writer = maintain_deployments(inbox.stream("repo_events"), source, store)
    deliver_merge(1, {"a": "A", "quiet": "B", "gone": "C"}, "a")
    deliver_merge(2, {"a": "B", "quiet": "B", "heir": "C"}, "a", "gone", "heir")
    assert_same_rows(
        store.read("deployments").where("batch = 1").select("name", "outcome"),
        [("a", "conflict"), ("quiet", "conflict"), ("heir", "create")],
    )
