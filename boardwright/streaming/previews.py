"""Track active previews, which are created by pushes and removed by branch deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.operators.events import DELETE_EVENT, PUSH_EVENT, is_event_type
from boardwright.operators.joins import lookup_join
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.streaming.event_log import (
    to_log_entries,
    append_new_events,
    get_newly_deleted_branches,
    pushes_to_apply,
)
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.sinks import commit_batches

_PREVIEWS_TABLE = "live_previews"
_PREVIEW_KEY = ["branch", "name"]


def maintain_live_previews(events: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``live_previews``: the folders pushed to each branch since it was last deleted."""
    return commit_batches(
        to_log_entries(events.where(is_event_type(PUSH_EVENT, DELETE_EVENT))),
        store,
        _merge,
    )


def stream_preview_lifecycle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay repository events and return the previews that should be active afterwards.

    Each row has the ``branch``, folder ``name``, number of ``deploys``, and first and last deploy
    times. Events are ordered by event time, so a late push never restores a deleted preview.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    replay.run(maintain_live_previews(replay.stream("repo_events"), store))
    return store.read(_PREVIEWS_TABLE)


def _merge(batch: DataFrame, pending: Transaction) -> None:
    """Add new pushes to the stored counts, fully recomputing only branches with a new delete."""
    new_events = append_new_events(batch, pending)
    deploys = _explode_deploys(pushes_to_apply(new_events, pending))
    existing_previews = pending.read(_PREVIEWS_TABLE, deploys.limit(0))
    deleted_previews, remaining_previews = (
        lookup_join(
            existing_previews, get_newly_deleted_branches(new_events), ["branch"], how
        )
        for how in ("semi", "anti")
    )
    previews_to_update = remaining_previews.join(
        _explode_deploys(new_events).select(_PREVIEW_KEY).distinct(),
        _PREVIEW_KEY,
        "left_semi",
    )
    pending.upsert(
        _PREVIEWS_TABLE,
        _aggregate_deploys(deploys.unionByName(previews_to_update)),
        _PREVIEW_KEY,
        deleted_previews,
    )


def _explode_deploys(pushes: DataFrame) -> DataFrame:
    return pushes.selectExpr(
        "branch",
        "explode(names) AS name",
        "1L AS deploys",
        "occurred_at AS first_at",
        "occurred_at AS last_at",
    )


def _aggregate_deploys(deploys: DataFrame) -> DataFrame:
    return deploys.groupBy(_PREVIEW_KEY).agg(
        F.sum("deploys").alias("deploys"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
