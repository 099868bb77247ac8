"""Detect stacked branches and potential conflicts between branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import MAIN_BRANCH, extract_folder_names
from boardwright.operators.events import (
    DELETE_EVENT,
    MERGE_EVENT,
    PUSH_EVENT,
    is_event_type,
    get_latest_events,
    get_pushes_after,
)
from boardwright.operators.graphs import resolve_chain_roots
from boardwright.operators.joins import block_join, lookup_join
from boardwright.sources.tables import Source, read_table


def contested_folders(spark: SparkSession, source: Source) -> DataFrame:
    """Return report folders changed by multiple open ``branches``, one row per folder and branch.

    Only pushes after a branch's latest merge or delete count as open changes.
    """
    events = read_table(spark, source, "repo_events")
    changes = (
        get_pushes_after(events, events.where(is_event_type(MERGE_EVENT, DELETE_EVENT)))
        .select(
            F.explode(extract_folder_names("changed_paths")).alias("name"), "branch"
        )
        .distinct()
    )
    conflicts = (
        changes.groupBy("name")
        .agg(F.count("*").alias("branches"))
        .where("branches > 1")
    )
    return lookup_join(changes, conflicts, ["name"], "inner")


def branch_collisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of open branches that change the same reports and may overwrite each other.

    Every generated pair contributes to the result, which is quadratic in the branches per folder.
    For folders with many branches, :func:`contested_folders` gives a linear-size equivalent.
    """
    changes = contested_folders(spark, source)
    left, right = (
        changes.withColumnRenamed("branch", f"branch_{side}") for side in "ab"
    )
    return (
        block_join(left, right, "name", "branch_b", "branches")
        .where("branch_a < branch_b")
        .groupBy("branch_a", "branch_b")
        .agg(F.count("*").alias("folders"), F.min("name").alias("first_folder"))
    )


def stacked_branch_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each branch's ``root`` and its ``depth`` in merges. Both are null for cycles.

    A branch's ``parent`` is the base branch of its latest pull request. If ``reaches_main`` is
    false, its changes will never be published.
    """
    pr_pushes = read_table(spark, source, "repo_events").where(
        is_event_type(PUSH_EVENT)
        & F.col("base_branch").isNotNull()
        & (F.col("branch") != MAIN_BRANCH)
    )
    return resolve_chain_roots(
        get_latest_events(pr_pushes, ["base_branch"]).toDF("node", "parent")
    ).select(
        F.col("node").alias("branch"),
        "parent",
        "root",
        F.col("depth").cast("int"),
        F.col("root").eqNullSafe(MAIN_BRANCH).alias("reaches_main"),
    )
