"""Detect source file errors that pass publish validation but break the published report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.report_sql import (
    ascii_lower,
    resolve_declared_table,
    extract_table_alias,
    extract_table_names,
)
from boardwright.functions.reports import (
    DECLARATION_MARKER,
    MAIN_BRANCH,
    strip_declaration,
)
from boardwright.operators.manifests import FOLDER_KEY, build_report_folders
from boardwright.operators.report_sql import with_table_status
from boardwright.sources.tables import Source, read_table
from boardwright.sources.workspace import materialize

_DEFAULT_EXPORT = r"\bexport\s+default\b|\bexport\s*\{[^}]*\bdefault\s*[,}]"


def check_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Check valid folders for violations that would break the published report, and flag new ones.

    Returns one row per ``branch``, folder ``name``, ``rule`` and ``subject``:

    - ``no_default_export``: the source file has no component to render;
    - ``declaration_survives``: publishing can't strip its database declaration;
    - ``undeclared_alias``, ``unknown_share``, ``unknown_table``: the table in ``subject``
      can't be read;
    - ``unused_resource``: no table reference uses the manifest alias in ``subject``.

    ``is_new`` flags violations absent from the main branch and can be used to fail a pull request.
    """
    files = read_table(spark, source, "report_files")
    folders = build_report_folders(
        files, source=_extract_source_metadata(F.col("content"))
    ).where("error IS NULL")
    folders = materialize(folders.select(*FOLDER_KEY, "required_resources", "source.*"))
    violations = materialize(
        _find_folder_violations(folders).unionByName(
            _find_unreadable_tables(folders, read_table(spark, source, "share_tables"))
        )
    )
    join_keys = ["name", "rule", "subject"]
    main_violations = violations.where(F.col("branch") == MAIN_BRANCH).selectExpr(
        *join_keys, "true AS on_main"
    )
    return violations.join(main_violations, join_keys, "left").select(
        "branch", *join_keys, F.col("on_main").isNull().alias("is_new")
    )


def _extract_source_metadata(content: Column) -> Column:
    """Extract only the metadata the rules need, to avoid shuffling the source text."""
    published_content = strip_declaration(content)
    return F.struct(
        published_content.rlike(_DEFAULT_EXPORT).alias("has_export"),
        published_content.contains(DECLARATION_MARKER).alias("has_declaration"),
        F.array_distinct(extract_table_names(published_content)).alias("tables"),
    )


def _find_folder_violations(folders: DataFrame) -> DataFrame:
    file_level_subject = F.array(F.lit(""))
    aliases = F.transform("required_resources.alias", ascii_lower)
    subjects_by_rule = {
        "no_default_export": F.when(~F.col("has_export"), file_level_subject),
        "declaration_survives": F.when(F.col("has_declaration"), file_level_subject),
        "unused_resource": F.array_except(
            aliases, F.transform("tables", extract_table_alias)
        ),
    }
    return (
        folders.withColumns(subjects_by_rule)
        .unpivot(list(FOLDER_KEY), list(subjects_by_rule), "rule", "subjects")
        .select(*FOLDER_KEY, "rule", F.explode("subjects").alias("subject"))
    )


def _find_unreadable_tables(folders: DataFrame, share_tables: DataFrame) -> DataFrame:
    table_refs = (
        folders.withColumn("subject", F.explode("tables"))
        .withColumn("table", resolve_declared_table(F.col("subject")))
        .select(*FOLDER_KEY, "subject", "table.*")
    )
    unreadable = with_table_status(table_refs, share_tables).where("status <> 'ok'")
    return unreadable.select(*FOLDER_KEY, F.col("status").alias("rule"), "subject")
