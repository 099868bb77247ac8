"""Run a full release cycle as a single resumable job."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import is_preview_branch
from boardwright.plans.publishing.publish import publish_folders, remove_stale_previews
from boardwright.plans.stored_registry import REGISTRY_TABLE, read_current_registry
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source, read_branch, read_table


class Stage(NamedTuple):
    """A release stage that writes the updated registry and a ``NAME_outcomes`` table."""

    name: str
    run: Callable[[Transaction, DataFrame, Source], None]
    outcomes: tuple[str, ...]


def _publish_main(pending: Transaction, registry: DataFrame, source: Source) -> None:
    files = read_branch(pending.spark, source)
    publish_folders(pending, registry, files, outcomes_table="main_outcomes")


def _publish_previews(
    pending: Transaction, registry: DataFrame, source: Source
) -> None:
    files = read_table(pending.spark, source, "report_files").where(is_preview_branch())
    publish_folders(
        pending, registry, files, as_previews=True, outcomes_table="previews_outcomes"
    )


def _clean_up(pending: Transaction, registry: DataFrame, source: Source) -> None:
    events = read_table(pending.spark, source, "repo_events")
    retained, removed = remove_stale_previews(pending, registry, events)
    outcomes = removed.selectExpr("id", "title", "'removed' AS outcome").unionByName(
        retained.selectExpr("id", "title", "'kept' AS outcome")
    )
    pending.replace("cleanup_outcomes", outcomes)


STAGES = (
    Stage("main", _publish_main, ("create", "update", "conflict", "invalid")),
    Stage("previews", _publish_previews, ("create", "update", "conflict", "invalid")),
    Stage("cleanup", _clean_up, ("removed", "kept")),
)


def release_cycle(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cycle: str | None = None,
) -> DataFrame:
    """Publish the main branch, publish previews, then clean up. Return outcome counts per stage.

    Rerunning with the same ``output`` resumes an unfinished cycle, or starts a new one if there is
    none. A named ``cycle`` is idempotent, so a scheduler can safely retry it.
    """
    store = TableStore(spark, output)
    run_stages(store, source, cycle)
    return reduce(
        DataFrame.unionByName, (_outcome_counts(store, stage) for stage in STAGES)
    )


def run_stages(store: TableStore, source: Source, cycle: str | None = None) -> None:
    """Run the cycle's unfinished stages. Each commits its registry and outcomes atomically."""
    row_counts = store.progress.get("registry_rows", {})
    last_cycle = store.progress.get("cycle")
    if cycle is None and len(row_counts) < len(STAGES):
        cycle = last_cycle
    elif cycle is None or cycle != last_cycle:
        row_counts = {}
    for stage in STAGES:
        if stage.name in row_counts:
            continue
        with store.transaction(cycle=cycle, stage=stage.name) as txn:
            stage.run(txn, read_current_registry(store, source), source)
            row_counts = {**row_counts, stage.name: txn.read(REGISTRY_TABLE).count()}
            txn.progress["registry_rows"] = row_counts


def _outcome_counts(store: TableStore, stage: Stage) -> DataFrame:
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome)
        for outcome in stage.outcomes
    ]
    registry_rows = F.lit(store.progress["registry_rows"][stage.name]).cast("bigint")
    return (
        store.read(f"{stage.name}_outcomes")
        .agg(*counts)
        .unpivot([], list(stage.outcomes), "outcome", "total")
        .select(
            F.lit(stage.name).alias("stage"), "*", registry_rows.alias("registry_rows")
        )
    )
