"""Deployment activity metrics for the repository."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.calendar import (
    in_trailing_months,
    truncate_to_month,
    month_labels,
)
from boardwright.functions.money import zero_fill
from boardwright.functions.reports import extract_folder_names
from boardwright.operators.events import (
    DELETE_EVENT,
    MERGE_EVENT,
    PUSH_EVENT,
    is_release,
    is_event_type,
)
from boardwright.operators.timeseries import join_spine, month_spine
from boardwright.plans import REPORTING_DATE
from boardwright.sources.tables import Source, read_table


def monthly_deploy_activity(
    spark: SparkSession,
    source: Source,
    as_of: date | None = REPORTING_DATE,
    months: int = 12,
) -> DataFrame:
    """Count preview and release deployments, folders, branches and deletes per trailing month.

    Each report folder changed by a push counts as one preview deployment, and each one changed by
    a merge into the main branch counts as one release. The series measures publishing load.
    """
    events = (
        read_table(spark, source, "repo_events")
        .where(in_trailing_months("occurred_at", as_of, months))
        .where(is_event_type(PUSH_EVENT, DELETE_EVENT) | is_release())
        .select(
            "event_id",
            "event_type",
            "branch",
            truncate_to_month("occurred_at").alias("month"),
            F.when(
                ~is_event_type(DELETE_EVENT), extract_folder_names("changed_paths")
            ).alias("names"),
        )
        .distinct()
    )
    metrics = {
        "previews": F.count(F.when(is_event_type(PUSH_EVENT), F.col("name"))),
        "releases": F.count(F.when(is_event_type(MERGE_EVENT), F.col("name"))),
        "folders": F.count_distinct("name"),
        "branches": F.count_distinct(
            F.when(is_event_type(PUSH_EVENT), F.col("branch"))
        ),
        "deletes": F.count_if(is_event_type(DELETE_EVENT)),
    }
    monthly_counts = (
        events.withColumn("name", F.explode_outer("names"))
        .groupBy("month")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    month, _ = month_labels("month")
    return join_spine(month_spine(spark, as_of, months), monthly_counts).select(
        month, *(zero_fill(name).alias(name) for name in metrics)
    )
