"""Predict how merging a branch would affect the published reports.

Publishing matches on title only, so changing a title orphans the old report, and reusing another
folder's title overwrites that folder's report. Neither problem is visible in a preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.money import zero_fill
from boardwright.functions.reports import MAIN_BRANCH, is_preview_branch
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import FOLDER_KEY, build_incoming_reports
from boardwright.operators.registry import publishing_outcome, count_titles
from boardwright.sources.tables import Source, read_table, scan_registry
from boardwright.sources.workspace import materialize


def merge_dry_run(spark: SparkSession, source: Source) -> DataFrame:
    """Return each folder's publishing outcome if only its branch were merged now.

    Nothing is published. The result has the ``title``, the ``outcome``, the ``matched_id`` that an
    update would overwrite, and two warning columns. ``orphaned_id`` is the report published under
    the folder's current ``main_title``, if the branch changes that title. ``rival_folders`` counts
    the other folders on the main branch that already use the proposed title.
    """
    files = read_table(spark, source, "report_files")
    folders = materialize(
        build_incoming_reports(files).select(*FOLDER_KEY, "title", "error")
    )
    main_folders = folders.where(F.col("branch") == MAIN_BRANCH)
    branch_folders = folders.where(is_preview_branch())

    live_titles = count_titles(scan_registry(spark, source), main_folders)
    title_counts = branch_folders.groupBy("branch", "title").agg(
        F.count("*").alias("claims")
    )
    df = branch_folders.join(
        main_folders.selectExpr("name", "title AS main_title"), "name", "left"
    )
    df = lookup_join(df, title_counts, ["branch", "title"])
    df = lookup_join(
        df, live_titles.withColumnRenamed("claims", "main_folders"), ["title"]
    )
    df = lookup_join(
        df,
        live_titles.selectExpr("title AS main_title", "matched_id AS main_id"),
        ["main_title"],
    )

    is_same_title = F.col("title") == F.col("main_title")
    return df.withColumn("outcome", publishing_outcome()).select(
        *FOLDER_KEY,
        "title",
        "main_title",
        "outcome",
        F.when(F.col("outcome") == "update", F.col("matched_id")).alias("matched_id"),
        F.when(~is_same_title, F.col("main_id")).alias("orphaned_id"),
        (zero_fill("main_folders") - F.when(is_same_title, 1).otherwise(0)).alias(
            "rival_folders"
        ),
    )
