"""Classify crawl captures against a URL blocklist/allowlist as of each capture's fetch time.

The list is a log of timestamped entries. Each has a ``pattern``, an ``action`` (``block``,
``allow`` or ``remove``), an ``effective_at`` timestamp and an optional ``expires_at``. A pattern
is a domain with an optional path. It matches all subdomains and everything below the path.
Scheme, user, port, query and fragment are ignored, and domains are case-insensitive.

All steps are DataFrame operations. None joins a pattern's captures to all of its entries or
sorts them in a single task, so either input can be heavily skewed towards one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardwright.llm.documents import unique_column_name
from boardwright.operators.joins import lookup_join
from boardwright.operators.ordered import assign_sorted_slices, build_version_history
from boardwright.sources.workspace import materialize

# Ordered from least to most strict.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"(?s)^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]/?#]*+\]|[^/?#:\s]*+)(?::\d*+)?(/[^?#]*+)?(?:[?#].*)?$"
)


def build_validity_intervals(entries_df: DataFrame) -> DataFrame:
    """Build the ``[valid_from, valid_to)`` intervals of each normalised pattern's ``action``.

    An entry is valid until it expires or the pattern's next entry takes effect; a null bound
    means unbounded. Ties on ``effective_at`` go to the strictest action, then the latest expiry.
    Entries with an invalid pattern or action are ignored, and duplicates have no effect.
    """
    strictness = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    ranked_entry = F.struct(strictness, F.isnull("expires_at"), "action", "expires_at")
    states_df = (
        entries_df.where((F.size(_domain_labels("pattern")) > 0) & (strictness > 0))
        .select(
            _pattern(_domain_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            F.col("effective_at").alias("valid_from"),
            ranked_entry.alias("claim"),
        )
        .groupBy("pattern", "valid_from")
        .agg(F.max("claim").alias("claim"))
        .select("pattern", "valid_from", "claim.action", "claim.expires_at")
    )
    return (
        build_version_history(states_df, "pattern", ["action", "expires_at"], "action")
        .selectExpr(
            "pattern", "action", "valid_from", "least(valid_to, expires_at) AS valid_to"
        )
        .where("action != 'remove' AND (valid_from < valid_to) IS NOT FALSE")
    )


def classify_captures(captures_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``kept`` to each capture based on its ``url`` and ``fetched_at``.

    Among the active matching entries, the longest domain wins, then the longest path; the match is
    returned as ``listed_pattern`` and ``listed_since``. ``kept`` is true for ``allowed`` and
    ``unlisted`` captures, and false for ``blocked``, ``invalid_url`` (null, or without a host) and
    ``undated`` ones. Duplicate captures are preserved and get the same result.

    The rows may be shuffled once, so drop any large columns that aren't needed first.
    """
    intervals_df = materialize(build_validity_intervals(entries_df))
    active_df = _as_of_join_intervals(
        _match_listed_patterns(captures_df, intervals_df), intervals_df
    )
    ranked_match = F.struct(
        "depth", "pattern", "interval.action", "interval.valid_from"
    )
    join_key = unique_column_name(captures_df, "capture")
    match_col = unique_column_name(captures_df, "ruling")
    best_matches_df = active_df.groupBy(F.col("capture").alias(join_key)).agg(
        F.max(ranked_match).alias(match_col)
    )

    status = (
        F.when(F.size(_domain_labels("url")) == 0, "invalid_url")
        .when(F.isnull("fetched_at"), "undated")
        .when(F.col(match_col)["action"] == "block", "blocked")
        .when(F.col(match_col)["action"] == "allow", "allowed")
        .otherwise("unlisted")
    )
    result_columns = {
        "kept": F.col("status").isin("allowed", "unlisted"),
        "listed_pattern": F.col(match_col)["pattern"],
        "listed_since": F.col(match_col)["valid_from"],
    }
    joined_df = lookup_join(
        captures_df.withColumn(join_key, F.struct("url", "fetched_at")),
        best_matches_df,
        [join_key],
    )
    return (
        joined_df.withColumn("status", status)
        .withColumns(result_columns)
        .drop(join_key, match_col)
    )


def _match_listed_patterns(
    captures_df: DataFrame, intervals_df: DataFrame
) -> DataFrame:
    """Pair each distinct ``capture`` with every matching ``pattern`` that was ever listed."""
    # Only try the few depths that occur in the list, so deeply nested URLs add no extra cost.
    pattern_depth = F.struct(
        F.size(_domain_labels("pattern")).alias("n"),
        F.size(_path_segments("pattern")).alias("m"),
    )
    depths = materialize(
        intervals_df.agg(F.collect_set(pattern_depth).alias("depths"))
    ).scalar()
    candidate_depths = F.expr(
        "filter(depths, depth -> depth.n <= size(labels) AND depth.m <= size(path))"
    )
    candidate_pattern = _pattern(
        F.expr("slice(labels, -depth.n, depth.n)"), F.slice("path", 1, "depth.m")
    )
    # Unlike a projection, a generator isn't inlined into every expression that uses its result.
    url_parts = F.struct(
        _domain_labels("url").alias("labels"),
        _path_segments("url").alias("path"),
        "depths",
    )
    candidates_df = (
        captures_df.where("fetched_at IS NOT NULL")
        .select("url", "fetched_at")
        .distinct()
        .withColumn("depths", depths)
        .select(
            F.struct("url", "fetched_at").alias("capture"), F.inline(F.array(url_parts))
        )
        .withColumn("depth", F.explode(candidate_depths))
        .select(candidate_pattern.alias("pattern"), "capture", "depth")
    )
    return lookup_join(
        candidates_df,
        intervals_df.select("pattern").distinct(),
        ["pattern"],
        "left_semi",
    )


def _as_of_join_intervals(matches_df: DataFrame, intervals_df: DataFrame) -> DataFrame:
    """As-of join each capture to the ``interval`` of its pattern that contains its fetch time.

    Captures and intervals are unioned into one timeline per pattern, which is split into sorted
    slices. Each capture takes the latest interval that started at or before its fetch time, from
    its own slice or, failing that, from an earlier one.
    """
    interval_starts_df = intervals_df.selectExpr(
        "pattern",
        "valid_from AS moment",
        "struct(valid_from, valid_to, action) AS `interval`",
    )
    timeline_df = matches_df.withColumn(
        "moment", F.col("capture.fetched_at")
    ).unionByName(interval_starts_df, allowMissingColumns=True)
    # Interval rows have a null capture, so they sort before captures with the same timestamp.
    sort_keys = ["moment", "capture"]
    sliced_df = materialize(assign_sorted_slices(timeline_df, ["pattern"], sort_keys))

    running_window = (
        Window.partitionBy("slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_slices_window = Window.partitionBy("slice.pattern").orderBy("slice.number")
    prior_slices_window = prior_slices_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_intervals_df = (
        sliced_df.groupBy("slice")
        .agg(F.max("interval").alias("last"))
        .select("slice", F.max("last").over(prior_slices_window).alias("inherited"))
        .where("inherited IS NOT NULL")
    )
    return (
        sliced_df.join(prior_intervals_df, "slice", "left")
        .withColumn(
            "interval",
            F.coalesce(F.last("interval", True).over(running_window), "inherited"),
        )
        .dropna(subset=["capture", "interval"])
        .where("(moment < `interval`.valid_to) IS NOT FALSE")
    )


def _extract_url_part(column: str, group: int) -> Column:
    return F.regexp_extract(F.trim(F.coalesce(column, F.lit(""))), _URL_PATTERN, group)


def _domain_labels(column: str) -> Column:
    return F.array_remove(F.split(F.lower(_extract_url_part(column, 1)), r"\."), "")


def _path_segments(column: str) -> Column:
    return F.array_remove(F.split(_extract_url_part(column, 2), "/"), "")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)
