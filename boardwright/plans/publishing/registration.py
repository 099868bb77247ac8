"""Deploy only the report folders registered in the workflow's path filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import (
    MAIN_BRANCH,
    REPORTS_FOLDER,
    extract_folder_name,
    is_preview_branch,
)
from boardwright.operators.events import PUSH_EVENT, is_release, is_event_type
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import FOLDER_KEY
from boardwright.plans.publishing.publish import OUTCOMES_TABLE, publish_folders
from boardwright.plans.stored_registry import read_current_registry
from boardwright.sources.store import TableStore
from boardwright.sources.tables import Source, read_raw_table, read_table
from boardwright.sources.workspace import materialize

# Regex equivalent of each glob wildcard supported in path filters.
_WILDCARDS = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}


def deploy_registered_folders(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    filters: DataFrame | str = "path_filters",
) -> DataFrame:
    """Publish changed folders that match a path filter and report those that don't.

    ``filters`` is a DataFrame or source table name that maps each folder ``name`` to one or more
    ``pattern`` globs, such as ``reports/NAME/**``. Merges into the main branch publish live
    reports; pushes to other branches publish previews. A folder is marked ``unregistered`` on a
    branch and skipped unless one of its filters matches a path changed on that branch. All other
    folders are published together, with the same outcomes as ``publish_changed_reports``.
    """
    store = TableStore(spark, output)
    if isinstance(filters, str):
        filters = read_raw_table(spark, source, filters)
    changed = materialize(
        _changed_folders(read_table(spark, source, "repo_events"), filters)
    )
    with store.transaction() as txn:
        _, published = publish_folders(
            txn,
            read_current_registry(store, source),
            read_table(spark, source, "report_files"),
            as_previews=is_preview_branch(),
            due=changed.where("is_registered").select(*FOLDER_KEY),
        )
        outcome = F.expr(
            "coalesce(outcome, if(is_registered, 'missing', 'unregistered'))"
        )
        outcomes = changed.join(published, list(FOLDER_KEY), "left").withColumn(
            "outcome", outcome
        )
        stored = txn.replace(OUTCOMES_TABLE, outcomes.drop("is_registered"))
    return stored.select(*FOLDER_KEY, "events", "outcome", "title", "matched_id")


def _changed_folders(events: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the change event count and ``is_registered`` flag per branch and folder."""
    changes = (
        events.where(is_release() | is_event_type(PUSH_EVENT) & is_preview_branch())
        .select(
            "event_id",
            F.when(is_release(), MAIN_BRANCH)
            .otherwise(F.col("branch"))
            .alias("branch"),
            F.explode("changed_paths").alias("path"),
        )
        .withColumn("name", extract_folder_name("path"))
        .dropna(subset="name")
    )
    patterns = filters.groupBy("name").agg(
        F.collect_set(_glob_to_regex()).alias("patterns")
    )
    is_matched = F.exists(
        "patterns", lambda pattern: F.rlike("path", pattern)
    ).eqNullSafe(True)
    return (
        lookup_join(changes, patterns, ["name"])
        .groupBy(*FOLDER_KEY)
        .agg(
            F.count_distinct("event_id").alias("events"),
            F.bool_or(is_matched).alias("is_registered"),
        )
    )


def _glob_to_regex() -> Column:
    """Convert a filter's glob ``pattern`` to a regex, treating its own folder name as a literal."""
    pattern = F.col("pattern")
    folder_path = F.concat(F.lit(f"{REPORTS_FOLDER}/"), "name", F.lit("/"))
    prefix = F.when(pattern.startswith(folder_path), folder_path).otherwise("")
    wildcards = F.create_map(
        *(F.lit(part) for pair in _WILDCARDS.items() for part in pair)
    )

    def escape_regex(text: Column) -> Column:
        return F.regexp_replace(text, r"\p{Punct}", r"\\$0")

    suffix = F.substr(pattern, F.length(prefix) + 1)
    tokens = F.transform(
        F.regexp_extract_all(suffix, F.lit(r"\*\*/?|[*?]|[^*?]+"), 0),
        lambda token: F.coalesce(
            F.try_element_at(wildcards, token), escape_regex(token)
        ),
    )
    return F.concat(
        F.lit(r"(?s)\A"), escape_regex(prefix), F.array_join(tokens, ""), F.lit(r"\z")
    )
