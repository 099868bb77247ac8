"""Expressions for report repository conventions: paths, titles, source code and resource lists."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MAIN_BRANCH = "main"
REPORTS_FOLDER = "reports"
MANIFEST_FILE = "report_metadata.json"
SOURCE_SUFFIX = ".tsx"

# The start of a source's database declaration for local preview, and the preview title suffix.
DECLARATION_MARKER = "export const REQUIRED_DATABASES"
PREVIEW_SUFFIX = " (Preview)"

_PREVIEW_SUFFIX_PATTERN = rf":([^:]+){re.escape(PREVIEW_SUFFIX)}\z"
_DECLARATION_PATTERN = re.escape(DECLARATION_MARKER) + r"[^\]]*\]"
_DECLARED_SHARE_PATTERN = r'path:\s*"([^"]*)",\s*alias:\s*"([^"]*)"'


def is_preview_branch() -> Column:
    """Check whether the report folders on ``branch`` are published as previews."""
    return ~F.col("branch").isin(MAIN_BRANCH, "")


def extract_folder_name(path: Column | str) -> Column:
    """Extract NAME from a path under ``reports/NAME/``; null for any other path."""
    return F.nullif(
        F.regexp_extract(path, rf"\A{REPORTS_FOLDER}/([^/]+)/", 1), F.lit("")
    )


def extract_folder_names(paths: Column | str) -> Column:
    """Extract the distinct report folder names from an array of paths; empty for a null array."""
    names = F.transform(F.coalesce(paths, F.array()), extract_folder_name)
    return F.array_distinct(F.array_compact(names))


def source_path(name: Column | str) -> Column:
    """Build the path of a report's source file."""
    return F.concat(
        F.lit(f"{REPORTS_FOLDER}/"), name, F.lit("/"), name, F.lit(SOURCE_SUFFIX)
    )


def manifest_path(name: Column | str) -> Column:
    """Build the path of a report's manifest."""
    return F.concat(F.lit(f"{REPORTS_FOLDER}/"), name, F.lit(f"/{MANIFEST_FILE}"))


def strip_declaration(source: Column | str, marker: str = DECLARATION_MARKER) -> Column:
    """Remove every span from ``marker`` through the next newline.

    A published report gets its databases from the registry and must not redeclare them.
    """
    return F.regexp_replace(source, _marker_line_pattern(marker), "")


def count_declarations(
    source: Column | str, marker: str = DECLARATION_MARKER
) -> Column:
    """Count the spans that :func:`strip_declaration` removes."""
    return F.regexp_count(source, F.lit(_marker_line_pattern(marker)))


def extract_declared_shares(source: Column | str) -> Column:
    """Extract the ``url`` and ``alias`` of each declared share; null if there is no declaration."""

    def parse_share(entry: Column) -> Column:
        url, alias = (
            F.regexp_extract(entry, _DECLARED_SHARE_PATTERN, group) for group in (1, 2)
        )
        return F.struct(url.alias("url"), alias.alias("alias"))

    declarations = F.regexp_extract_all(source, F.lit(_DECLARATION_PATTERN), 0)
    entries = F.transform(
        declarations,
        lambda text: F.regexp_extract_all(text, F.lit(_DECLARED_SHARE_PATTERN), 0),
    )
    return F.when(
        F.size(declarations) > 0, F.transform(F.flatten(entries), parse_share)
    )


def format_manifest_json(
    report_id: Column, title: Column, description: Column, resources: Column
) -> Column:
    """Format a manifest as pretty-printed JSON, including null fields."""
    manifest = F.struct(
        report_id.alias("id"),
        title.alias("title"),
        description.alias("description"),
        resources.alias("requiredResources"),
    )
    return F.to_json(manifest, {"ignoreNullFields": "false", "pretty": "true"})


def format_preview_title(title: Column, branch: Column) -> Column:
    """Return ``TITLE:BRANCH (Preview)``, or the plain title if the branch is null or empty."""
    preview_title = F.concat(title, F.lit(":"), branch, F.lit(PREVIEW_SUFFIX))
    return F.when(branch != "", preview_title).otherwise(title)


def extract_preview_branch(title: Column | str) -> Column:
    """Extract the branch name from a preview title; null for any other title."""
    return F.nullif(F.regexp_extract(title, _PREVIEW_SUFFIX_PATTERN, 1), F.lit(""))


def strip_preview_suffix(title: Column | str) -> Column:
    """Remove the ``:BRANCH (Preview)`` suffix from a title, if present."""
    return F.regexp_replace(title, _PREVIEW_SUFFIX_PATTERN, "")


def format_markdown_link_row(title: Column | str, report_id: Column | str) -> Column:
    """Format a Markdown table row that links to a published report."""
    return F.format_string("| %s | [Open Report](/reports/%s) |", title, report_id)


def format_resources(resources: Column | str = "required_resources") -> Column:
    """Format resources as ``alias=url;alias=url``. A null list, entry or field renders as empty."""

    def format_entry(entry: Column) -> Column:
        alias, url = (F.coalesce(entry[field], F.lit("")) for field in ("alias", "url"))
        return F.when(entry.isNull(), "").otherwise(F.concat(alias, F.lit("="), url))

    return F.concat_ws(";", F.transform(resources, format_entry)).alias("resources")


def extract_resource_urls(resources: str = "required_resources") -> Column:
    """Extract the distinct non-null URLs from a resource list."""
    return F.array_distinct(F.array_compact(F.col(resources)["url"]))


def fingerprint(*columns: str) -> Column:
    """Hash columns with SHA-256 to avoid shuffling long values. Null and empty hash differently."""
    return F.sha2(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}), 256)


def _marker_line_pattern(marker: str) -> str:
    return re.escape(marker) + r"[^\n]*\n"
