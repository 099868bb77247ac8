"""Parse and validate report folder manifests, and pair them with their source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.reports import (
    extract_folder_name,
    manifest_path,
    format_preview_title,
    source_path,
    strip_declaration,
)
from boardwright.operators.joins import lookup_join

FOLDER_KEY = ("branch", "name")

# The number 7 and the string "7" are indistinguishable once parsed into a string column, so every
# JSON string, including object keys, is prefixed with a marker before parsing.
_MARKER_PREFIX = "_"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_MANIFEST_SCHEMA = "struct<_id: string, _title: string, _description: string, _requiredResources: string>"
_RESOURCES_SCHEMA = "array<struct<_url: string, _alias: string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def is_manifest() -> Column:
    """Check whether ``path`` is a report folder's manifest."""
    return F.col("path") == manifest_path(extract_folder_name("path"))


def is_source() -> Column:
    """Check whether ``path`` is a report folder's source file."""
    return F.col("path") == source_path(extract_folder_name("path"))


def normalize_resources(entries: Column) -> Column:
    """Return each parsed entry's ``url`` and ``alias`` in order, or null unless all are strings."""
    resources = F.transform(
        entries,
        lambda entry: F.struct(
            *(_get_string_member(entry, name).alias(name) for name in ("url", "alias"))
        ),
    )
    all_valid = F.forall(
        resources, lambda r: r["url"].isNotNull() & r["alias"].isNotNull()
    )
    return F.when(all_valid, resources)


def parse_manifests(df: DataFrame) -> DataFrame:
    """Parse ``raw_manifest`` and add its fields as typed columns.

    ``parsed`` is true if the entire text is a single, strictly valid JSON object. ``id``,
    ``title``, ``description``, ``resource_count`` and ``required_resources`` are null if parsing
    fails, or if the corresponding field is missing or has the wrong type.
    """
    # Unlike a projection, a generator isn't inlined into every filter that uses its result.
    with_json = df.select(
        "*", F.inline(F.array(_parse_wrapped_json(F.col("raw_manifest"))))
    )
    is_parsed = F.expr(
        "member.manifest IS NOT NULL AND member.unreadable IS NULL AND elements <=> 1"
    )
    manifest = F.col("member.manifest")
    resources_json = manifest[f"{_MARKER_PREFIX}requiredResources"]
    entries = F.when(
        resources_json.startswith("["), F.from_json(resources_json, _RESOURCES_SCHEMA)
    )
    fields = {
        **{
            name: _get_string_member(manifest, name)
            for name in ("id", "title", "description")
        },
        "resource_count": F.json_array_length(resources_json),
        "required_resources": normalize_resources(entries),
    }
    return with_json.select(
        *df.columns,
        is_parsed.alias("parsed"),
        *(F.when(is_parsed, value).alias(name) for name, value in fields.items()),
    )


def extract_manifests(files: DataFrame) -> DataFrame:
    """Return the parsed manifests in ``files``, each with its folder ``name``."""
    manifests = files.where(is_manifest()).withColumn(
        "name", extract_folder_name("path")
    )
    return parse_manifests(manifests.withColumnRenamed("content", "raw_manifest"))


def validate_manifests(folders: DataFrame) -> DataFrame:
    """Add each parsed folder's first validation ``error``, or null if it can be published."""
    error = (
        F.when(F.col("raw_manifest").isNull(), "no_manifest")
        .when(~F.col("parsed"), "bad_json")
        .when(F.col("title").isNull(), "no_title")
        .when(F.coalesce("resource_count", F.lit(0)) == 0, "no_resources")
        .when(F.col("required_resources").isNull(), "bad_resource")
        .when(~F.col("has_source"), "no_source")
    )
    return folders.withColumn("error", error)


def build_report_folders(files: DataFrame, source: Column | None = None) -> DataFrame:
    """Build one validated row per ``branch`` and folder ``name``, with its manifest and ``source``.

    Pass ``source`` to shuffle only an extract of the source file's ``content``. If the caller never
    uses the column, it is pruned and no source text is shuffled.
    """
    content = F.col("content")
    folder_files = files.select(
        "branch",
        extract_folder_name("path").alias("name"),
        F.when(is_manifest(), content).alias("raw_manifest"),
        F.when(is_source(), content if source is None else source).alias("source"),
        is_source().alias("has_source"),
    )
    folders = (
        folder_files.where(F.col("name").isNotNull())
        .groupBy(*FOLDER_KEY)
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("raw_manifest", "source", "has_source")
            )
        )
    )
    return validate_manifests(parse_manifests(folders))


def filter_files_by_folder(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Return the files in ``folders``, matched on ``branch`` and ``name``."""
    with_folder = files.withColumn("name", extract_folder_name("path"))
    return lookup_join(
        with_folder, folders.select(*FOLDER_KEY), FOLDER_KEY, "left_semi"
    ).drop("name")


def build_incoming_reports(
    files: DataFrame, as_previews: Column | bool = False
) -> DataFrame:
    """Return each folder's report fields and validation ``error``. Invalid folders have no title."""
    title = format_preview_title(
        F.col("title"), F.when(F.lit(as_previews), F.col("branch"))
    )
    return build_report_folders(files).select(
        *FOLDER_KEY,
        "error",
        F.when(F.col("error").isNull(), title).alias("title"),
        "description",
        "required_resources",
    )


def build_incoming_contents(files: DataFrame) -> DataFrame:
    """Return the ``content`` to publish for each folder: its source without the declaration."""
    return files.where(is_source()).select(
        "branch",
        extract_folder_name("path").alias("name"),
        strip_declaration("content").alias("content"),
    )


def _parse_wrapped_json(raw_json: Column) -> Column:
    """Parse JSON text as an object ``member``, and count its ``elements`` when wrapped in an array.

    Spark stops parsing after the first value. Trailing content fails one of these two checks.
    """
    prefixed = F.regexp_replace(raw_json, _JSON_STRING_PATTERN, f'"{_MARKER_PREFIX}$1"')
    wrapped = F.concat(F.lit('{"manifest":'), prefixed, F.lit("}"))
    member = F.from_json(
        wrapped, f"manifest {_MANIFEST_SCHEMA}, unreadable string", _STRICT_JSON_OPTIONS
    )
    element_count = F.json_array_length(F.concat(F.lit("["), raw_json, F.lit("]")))
    return F.struct(member.alias("member"), element_count.alias("elements"))


def _get_string_member(json_object: Column, name: str) -> Column:
    """Return a member's value if it is a JSON string, otherwise null."""
    value = json_object[_MARKER_PREFIX + name]
    return F.when(
        value.startswith(_MARKER_PREFIX),
        F.substr(value, F.lit(len(_MARKER_PREFIX) + 1)),
    )
