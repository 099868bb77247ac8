"""Sessionize each branch's pushes into bursts, which need only one preview deploy per report.

Spark's built-in session windows would require a watermark, which drops late events, and would sort
a busy branch's events in a single task. Instead, pushes are pre-aggregated into time buckets as
wide as the session gap. Pushes in the same bucket always belong to the same burst, and the number
of buckets per branch is bounded by the time range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.calendar import to_calendar_seconds
from boardwright.operators.events import PUSH_EVENT, is_event_type
from boardwright.operators.joins import lookup_join
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.sources.workspace import materialize
from boardwright.streaming.event_log import (
    to_log_entries,
    append_new_events,
    read_log_since,
)
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.sinks import commit_batches

BURST_GAP_SECONDS = 15 * 60

_BURSTS_TABLE = "push_bursts"
_BURST_KEY = ["branch", "started_at"]


def maintain_push_bursts(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``push_bursts``: per-branch sessions of pushes at most 15 minutes apart."""
    return commit_batches(
        to_log_entries(events.where(is_event_type(PUSH_EVENT))), store, _merge
    )


def stream_push_bursts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay repository events and return push bursts with the deploys that debouncing would save.

    Each row has the ``branch``, start and end times, and counts of ``pushes`` and distinct
    ``folders``. A late push may extend an existing burst or merge two bursts.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    replay.run(maintain_push_bursts(replay.stream("repo_events"), store))
    return store.read(_BURSTS_TABLE)


def _merge(batch: DataFrame, pending: Transaction) -> None:
    """Recompute and upsert only the bursts that the batch creates, extends or merges."""
    new_spans = (
        append_new_events(batch, pending)
        .groupBy("branch", _time_bucket("occurred_at").alias("slot"))
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
        )
    )
    merged_spans = materialize(
        _merge_spans(pending.read(_BURSTS_TABLE, new_spans.limit(0)), new_spans)
    )
    burst_bounds = merged_spans.select("branch", "burst.*").distinct()
    bursts = _aggregate_bursts(
        burst_bounds, read_log_since(pending, merged_spans, "started_at")
    )
    pending.upsert(
        _BURSTS_TABLE, bursts, _BURST_KEY, deleted=merged_spans.where("NOT is_new")
    )


def _merge_spans(bursts: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the new spans and affected existing bursts, each with its merged ``burst`` bounds."""
    columns = [*_BURST_KEY, "ended_at"]
    candidate_bursts = bursts.join(
        new_spans.select("branch").distinct(), "branch", "left_semi"
    )
    spans = candidate_bursts.select(*columns, F.lit(False).alias("is_new")).unionByName(
        new_spans.select(*columns, F.lit(True).alias("is_new"))
    )
    branch_window = Window.partitionBy("branch").orderBy("started_at", "is_new")
    previous_end = F.max("ended_at").over(
        branch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = F.col("started_at") > previous_end + F.expr(
        f"INTERVAL {BURST_GAP_SECONDS} SECONDS"
    )
    burst_window = Window.partitionBy("branch", "gaps")
    burst_bounds = F.struct(
        F.min("started_at").over(burst_window).alias("started_at"),
        F.max("ended_at").over(burst_window).alias("ended_at"),
    )
    return (
        spans.withColumn("after_gap", exceeds_gap)
        .withColumn("gaps", F.count_if("after_gap").over(branch_window))
        .withColumns(
            {
                "burst": burst_bounds,
                "is_changed": F.bool_or("is_new").over(burst_window),
            }
        )
        .where("is_changed")
        .select(*_BURST_KEY, "is_new", "burst")
    )


def _aggregate_bursts(burst_bounds: DataFrame, pushes: DataFrame) -> DataFrame:
    """Compute metrics per burst, joining pushes to bursts on branch and time bucket."""
    bucket_range = F.sequence(_time_bucket("started_at"), _time_bucket("ended_at"))
    burst_buckets = burst_bounds.withColumn("slot", F.explode(bucket_range))
    bucketed_pushes = pushes.withColumn("slot", _time_bucket("occurred_at"))
    return (
        lookup_join(bucketed_pushes, burst_buckets, ["branch", "slot"], "inner")
        .select("*", F.posexplode_outer("names").alias("index", "name"))
        .groupBy(*_BURST_KEY, "ended_at")
        .agg(
            F.expr("count_if(coalesce(index, 0) = 0) AS pushes"),
            F.expr("count(DISTINCT name) AS folders"),
            F.expr("count(name) - count(DISTINCT name) AS deploys_saved"),
        )
    )


def _time_bucket(time_col: str) -> Column:
    return F.floor(to_calendar_seconds(time_col) / BURST_GAP_SECONDS)
