"""Persistent log of repository events, used to recompute the results that a batch affects.

An event can arrive months late and still change past results, so no watermark can finalize them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.functions.reports import extract_folder_names
from boardwright.operators.events import (
    DELETE_EVENT,
    PUSH_EVENT,
    event_order,
    is_event_type,
)
from boardwright.operators.joins import lookup_join, on_or_after_min_date
from boardwright.sources.store import Transaction

EVENT_LOG_TABLE = "event_log"


def to_log_entries(events: DataFrame) -> DataFrame:
    """Convert events to the log schema, replacing changed paths with folder ``names``."""
    return events.select(
        "event_id",
        "event_type",
        "branch",
        "occurred_at",
        F.to_date("occurred_at").alias("day"),
        extract_folder_names("changed_paths").alias("names"),
    )


def append_new_events(batch: DataFrame, pending: Transaction) -> DataFrame:
    """Deduplicate the batch, then append and return the events not already in the log."""
    new_events = batch.distinct()
    if EVENT_LOG_TABLE in pending:
        new_events = new_events.join(
            read_log_since(pending, batch, "day"), "event_id", "left_anti"
        )
    return pending.append(EVENT_LOG_TABLE, new_events)


def read_log_since(pending: Transaction, df: DataFrame, time_col: str) -> DataFrame:
    """Read the log from the earliest ``time_col`` date in ``df`` onward, skipping older files."""
    return pending.read(EVENT_LOG_TABLE).where(on_or_after_min_date(df, time_col))


def get_newly_deleted_branches(new_events: DataFrame) -> DataFrame:
    """Return each distinct ``branch`` with a delete event in ``new_events``."""
    return new_events.where(is_event_type(DELETE_EVENT)).select("branch").distinct()


def pushes_to_apply(new_events: DataFrame, pending: Transaction) -> DataFrame:
    """Return new pushes and all pushes to newly deleted branches, unless superseded by a delete.

    Log entries older than the earliest new event are skipped: an older push precedes every new
    delete, and an older delete precedes every new push, so neither affects the result.
    """
    recent_events = read_log_since(pending, new_events, "day").withColumn(
        "is_new", F.lit(False)
    )
    events = new_events.withColumn("is_new", F.lit(True)).unionByName(recent_events)
    latest_deletes = (
        events.where(is_event_type(DELETE_EVENT))
        .groupBy("branch")
        .agg(
            F.max(event_order()).alias("ended"),
            F.bool_or("is_new").alias("is_recounted"),
        )
    )
    return (
        lookup_join(events.where(is_event_type(PUSH_EVENT)), latest_deletes, ["branch"])
        .where(F.isnull("ended") | (event_order() > F.col("ended")))
        .where("is_new <> (is_recounted IS TRUE)")
        .select(new_events.columns)
    )
