"""Filter and aggregate branch events from the repository host.

Events are applied in ``occurred_at``, then ``event_id`` order, regardless of arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.reports import MAIN_BRANCH, extract_folder_names
from boardwright.operators.joins import lookup_join

PUSH_EVENT = "pull_request"
MERGE_EVENT = "merge"
DELETE_EVENT = "branch_delete"


def is_event_type(*event_types: str) -> Column:
    """Check whether an event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def is_release() -> Column:
    """Check whether an event is a merge into the main branch."""
    return is_event_type(MERGE_EVENT) & (F.col("base_branch") == MAIN_BRANCH)


def event_order() -> Column:
    """Return the sort key that defines the order in which events are applied."""
    return F.struct("occurred_at", "event_id")


def get_latest_events(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest event for each ``branch``."""
    latest = F.max_by(F.struct(*columns), event_order())
    return events.groupBy("branch").agg(latest.alias("last")).select("branch", "last.*")


def get_deleted_branches(events: DataFrame) -> DataFrame:
    """Return each ``branch`` that was deleted and has no later push."""
    latest = get_latest_events(
        events.where(is_event_type(PUSH_EVENT, DELETE_EVENT)), ["event_type"]
    )
    return latest.where(is_event_type(DELETE_EVENT)).select("branch")


def get_released_folders(events: DataFrame) -> DataFrame:
    """Return the ``name`` of each report folder changed by a merge into the main branch."""
    folder_names = F.explode(extract_folder_names("changed_paths")).alias("name")
    return events.where(is_release()).select(folder_names).distinct()


def get_pushes_after(events: DataFrame, end_events: DataFrame) -> DataFrame:
    """Return the pushes in ``events`` that follow all ``end_events`` for the same branch."""
    cutoffs = end_events.groupBy("branch").agg(F.max(event_order()).alias("ended"))
    pushes = events.where(is_event_type(PUSH_EVENT))
    return lookup_join(
        pushes, cutoffs, ["branch"], "left_anti", event_order() < F.col("ended")
    )
