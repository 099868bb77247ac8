"""Operations on the registry of published reports. Each change returns the updated registry."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardwright.functions.keys import name_based_uuid, parse_uuid
from boardwright.functions.reports import extract_preview_branch
from boardwright.operators.joins import lookup_join
from boardwright.operators.manifests import FOLDER_KEY
from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.workspace import materialize

API_VERSION = 1
REGISTRY_COLUMNS = SCHEMAS["report_registry"].names
CONTENT_FIELDS = ("content", "required_resources")
METADATA_FIELDS = ("title", "description")

# Callback that writes rows to durable storage and returns them as written.
RecordFn = Callable[[DataFrame], DataFrame]


def lookup_by_title(registry: DataFrame, title: str) -> DataFrame:
    """Return the ``id`` of every report whose title matches exactly."""
    return registry.where(F.col("title") == title).select("id")


def count_titles(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count incoming rows (``claims``) and registry rows (``matches``) per title in either table.

    ``matched_id`` is the matching report's id if there is exactly one.
    """
    incoming_titles = incoming.select("title", F.lit(None).cast("string").alias("id"))
    return (
        incoming_titles.unionByName(registry.select("title", "id"))
        .where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.count_if(F.col("id").isNull()).alias("claims"),
            F.count("id").alias("matches"),
            F.when(F.count("id") == 1, F.min("id")).alias("matched_id"),
        )
    )


def count_incoming_title_matches(registry: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the result of :func:`count_titles` for incoming titles only."""
    return count_titles(registry, incoming).where("claims > 0")


def publishing_outcome() -> Column:
    """Derive a folder's outcome from its ``error`` and its title's ``claims`` and ``matches``."""
    return (
        F.when(F.col("error").isNotNull(), "invalid")
        .when(_conflict_reason().isNotNull(), "conflict")
        .when(F.col("matches") == 1, "update")
        .otherwise("create")
    )


def generate_report_id(registry: DataFrame, title: Column | str = "title") -> Column:
    """Generate a deterministic id for a new report, stable across retries.

    The input includes a hash of the registry's current ids, which avoids a collision with a
    report that was created under the same title and later renamed.
    """
    ids_hash = registry.agg(F.bit_xor(F.xxhash64("id")).cast("string")).scalar()
    return name_based_uuid(F.concat_ws(":", ids_hash, title))


def insert_reports(registry: DataFrame, reports: DataFrame) -> DataFrame:
    """Insert ``reports``, generating ids from their unique titles if there is no ``id`` column."""
    if "id" not in reports.columns:
        reports = reports.withColumn("id", generate_report_id(registry))
    versioned = reports.withColumn("api_version", F.lit(API_VERSION))
    return registry.unionByName(versioned.select(registry.columns))


def update_content(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Update content and resources by ``id``. Extra columns in ``changes`` are updated or added."""
    versioned = changes.withColumn("api_version", F.lit(API_VERSION))
    return _update_by_id(registry, versioned, CONTENT_FIELDS, protected=METADATA_FIELDS)


def update_metadata(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Update title and description by ``id``. Extra columns in ``changes`` are updated or added."""
    return _update_by_id(
        registry, changes, METADATA_FIELDS, protected=(*CONTENT_FIELDS, "api_version")
    )


def upsert_by_title(
    registry: DataFrame,
    incoming: DataFrame,
    contents: DataFrame | None = None,
    key_cols: Sequence[str] = FOLDER_KEY,
    record: RecordFn = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Upsert incoming reports, identified by ``key_cols``, matching the registry on title only.

    Returns the updated registry with a ``change`` column, and one ``outcome`` per incoming row:

    - ``invalid``: the row has an ``error``, which becomes the ``reason``;
    - ``conflict``: the title matches another incoming row or multiple reports;
    - ``update``: the title matches exactly one report, which keeps its id;
    - ``create``: the title matches no report.

    Outcomes are resolved from titles only and persisted with ``record`` before being applied. The
    large ``content`` column can be passed separately in ``contents``, which is read only once.
    """
    outcomes = record(_resolve_outcomes(registry, incoming, key_cols))
    accepted = outcomes.where(F.col("id").isNotNull())
    reports = incoming if contents is None else contents.join(incoming, list(key_cols))
    published = reports.drop("id", "title").join(
        accepted.select(*key_cols, "id", "title", F.col("outcome").alias("change")),
        list(key_cols),
    )
    unchanged = registry.select(*REGISTRY_COLUMNS, F.lit("none").alias("change")).join(
        accepted.select("id"), "id", "left_anti"
    )
    return insert_reports(unchanged, published), outcomes


def get_previews(registry: DataFrame) -> DataFrame:
    """Return the registry's preview reports, each with its ``branch``."""
    with_branch = registry.withColumn("branch", extract_preview_branch("title"))
    return with_branch.where(F.col("branch").isNotNull())


def delete_previews(
    registry: DataFrame, branches: DataFrame, record: RecordFn = materialize
) -> tuple[DataFrame, DataFrame]:
    """Delete previews for ``branches``, returning the updated registry and recorded deletions."""
    previews = get_previews(registry.select("id", "title"))
    removed = record(lookup_join(previews, branches, ["branch"], "left_semi"))
    return registry.join(removed.select("id"), "id", "left_anti"), removed


def repoint_share(registry: DataFrame, old_url: str, new_url: str) -> DataFrame:
    """Replace ``old_url`` with ``new_url`` in each resource list, and add a ``replaced`` count."""

    def has_old_url(entry: Column) -> Column:
        return entry["url"] == old_url

    def replace_url(entry: Column) -> Column:
        return F.when(
            has_old_url(entry), entry.withField("url", F.lit(new_url))
        ).otherwise(entry)

    replaced_count = F.coalesce(
        F.array_size(F.filter("required_resources", has_old_url)), F.lit(0)
    )
    return registry.withColumn("replaced", replaced_count).withColumn(
        "required_resources", F.transform("required_resources", replace_url)
    )


def _conflict_reason() -> Column:
    return F.when(F.col("claims") > 1, "title_shared_by_folders").when(
        F.col("matches") > 1, "title_shared_by_reports"
    )


def _resolve_outcomes(
    registry: DataFrame, incoming: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    validated = incoming.selectExpr(
        *key_cols,
        "if(error IS NULL, title, NULL) AS title",
        "coalesce(error, if(title IS NULL, 'no_title', NULL)) AS error",
    )
    matched_id = F.when(F.col("outcome") == "update", F.col("matched_id"))
    return (
        lookup_join(
            validated, count_incoming_title_matches(registry, validated), ["title"]
        )
        .withColumn("outcome", publishing_outcome())
        .select(
            *key_cols,
            "title",
            "outcome",
            F.coalesce("error", _conflict_reason()).alias("reason"),
            "matches",
            matched_id.alias("matched_id"),
            matched_id.when(
                F.col("outcome") == "create", generate_report_id(registry)
            ).alias("id"),
        )
    )


def _update_by_id(
    registry: DataFrame,
    changes: DataFrame,
    fields: Sequence[str],
    protected: Sequence[str],
) -> DataFrame:
    """Overwrite columns by id, including with nulls. Duplicate ids in ``changes`` fail the job."""
    extra_cols = [
        name for name in changes.columns if name not in ("id", *fields, *protected)
    ]
    update_cols = [*fields, *extra_cols]
    single_change = F.when(F.count("*") == 1, F.first(F.struct(*update_cols)))
    duplicate_error = F.raise_error(
        F.concat(F.lit("several changes to report "), F.first("id"))
    )
    changes_by_id = changes.groupBy(parse_uuid(F.col("id")).alias("id")).agg(
        single_change.otherwise(duplicate_error).alias("new")
    )
    existing_cols = registry.columns
    update_exprs = {
        name: F.when(F.col("new").isNotNull(), F.col(f"new.{name}")).otherwise(
            F.col(name) if name in existing_cols else None
        )
        for name in update_cols
    }
    return (
        registry.join(changes_by_id, "id", "left").withColumns(update_exprs).drop("new")
    )
