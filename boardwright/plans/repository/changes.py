"""Diff each branch against the main branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import MAIN_BRANCH
from boardwright.sources.tables import Source, read_table


def preview_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the files added or modified on each branch, with added and removed line counts.

    Lines are compared as a multiset, so a moved line counts as neither added nor removed.
    """
    files = read_table(spark, source, "report_files")
    is_main = F.col("branch") == MAIN_BRANCH
    main_files = files.where(is_main).select("path", F.col("content").alias("original"))
    file_key = ["branch", "path", "status"]
    lines_by_sign = F.create_map(
        F.lit(1), _split_lines("content"), F.lit(-1), _split_lines("original")
    )
    return (
        files.where(~is_main)
        .join(main_files, "path", "left")
        .where("NOT (content <=> original)")
        .withColumn("status", F.expr("if(original IS NULL, 'added', 'modified')"))
        # Both aggregations below reuse this partitioning, which avoids shuffling exploded lines.
        .repartition("branch", "path")
        .select(*file_key, F.explode(lines_by_sign).alias("sign", "lines"))
        .select(*file_key, "sign", F.explode_outer("lines").alias("line"))
        .groupBy(*file_key, "line")
        .agg(F.expr("sum(if(line IS NULL, 0, sign)) AS surplus"))
        .groupBy(*file_key)
        .agg(
            F.expr("sum(greatest(surplus, 0)) AS lines_added"),
            F.expr("sum(greatest(-surplus, 0)) AS lines_removed"),
        )
    )


def _split_lines(text_col: str) -> Column:
    lines = F.split(text_col, "\n")
    return F.slice(
        lines, 1, F.size(lines) - (F.element_at(lines, -1) == "").cast("int")
    )
