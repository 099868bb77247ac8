"""Build pull request comments for published previews and detect stale previews."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import timestamp_ntz_literal
from boardwright.functions.reports import format_markdown_link_row
from boardwright.operators.events import (
    DELETE_EVENT,
    MERGE_EVENT,
    PUSH_EVENT,
    is_event_type,
    get_latest_events,
)
from boardwright.operators.joins import lookup_join
from boardwright.operators.ordered import add_running_totals, assign_sorted_slices
from boardwright.operators.registry import get_previews
from boardwright.plans import CLEANUP_TIME
from boardwright.sources.tables import Source, read_table, scan_registry

_LINE_ORDER = ("title", "id")


def preview_comments(spark: SparkSession, source: Source) -> DataFrame:
    """Build each branch's pull request comment: a Markdown table linking to all its previews.

    Lines are sorted and concatenated per slice, so the final aggregation only combines the slices.
    Each comment must still fit in one value; :func:`preview_comment_pages` avoids that limit.
    """
    return (
        assign_sorted_slices(_read_previews(spark, source), ["branch"], _LINE_ORDER)
        .groupBy("slice")
        .agg(*_comment_aggregates())
        .groupBy("slice.branch")
        .agg(
            F.sum("previews").alias("previews"),
            _concat_ordered_lines(F.col("body"), "slice.number").alias("body"),
        )
    )


def preview_comment_pages(
    spark: SparkSession, source: Source, page_size: int = 200
) -> DataFrame:
    """Build paginated preview comments, since Git hosts limit comment length.

    Every preview is listed, with up to ``page_size`` per ``page``. ``pages`` is the branch's total.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    return (
        add_running_totals(_read_previews(spark, source), ["branch"], _LINE_ORDER)
        .groupBy(
            "branch",
            F.ceil(F.col("position") / page_size).alias("page"),
            F.ceil(F.col("group_rows") / page_size).alias("pages"),
        )
        .agg(*_comment_aggregates())
    )


def stale_previews(
    spark: SparkSession,
    source: Source,
    now: datetime | None = CLEANUP_TIME,
    idle_days: int = 30,
) -> DataFrame:
    """Return previews whose branch is unknown, deleted, merged, or idle as of ``now`` (UTC).

    The cleanup triggered by branch deletion misses most of these. Each row has a ``reason`` and the
    time of the branch's latest event. A branch is idle after ``idle_days`` without a push. Nothing
    is deleted.
    """
    idle_cutoff = (now or datetime.now(UTC).replace(tzinfo=None)) - timedelta(
        days=idle_days
    )
    events = read_table(spark, source, "repo_events").where(
        is_event_type(PUSH_EVENT, MERGE_EVENT, DELETE_EVENT)
    )
    latest_events = get_latest_events(events, ["event_type", "occurred_at"])
    reason = (
        F.when(F.col("event_type").isNull(), "unknown_branch")
        .when(is_event_type(DELETE_EVENT), "deleted")
        .when(is_event_type(MERGE_EVENT), "merged")
        .when(F.col("occurred_at") < timestamp_ntz_literal(idle_cutoff), "idle")
    )
    return (
        lookup_join(_read_previews(spark, source), latest_events, ["branch"])
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
        .selectExpr("id", "title", "branch", "reason", "occurred_at AS last_event_at")
    )


def _read_previews(spark: SparkSession, source: Source) -> DataFrame:
    return get_previews(scan_registry(spark, source).select("id", "title"))


def _comment_aggregates() -> list[Column]:
    body = _concat_ordered_lines(format_markdown_link_row("title", "id"), *_LINE_ORDER)
    return [F.count("*").alias("previews"), body.alias("body")]


def _concat_ordered_lines(text: Column, *sort_cols: str) -> Column:
    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*sort_cols, text.alias("text")))
    )
    return F.array_join(sorted_lines["text"], "\n")
