"""Ordered window operations that scale to groups of any size.

A regular window sorts an entire group in one task. These operators instead range-partition rows
into sorted slices. One window runs within each slice, and a second runs over the per-slice
aggregates to propagate state across slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from boardwright.sources.workspace import materialize

Order = Sequence[Column | str]


def assign_sorted_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add a ``slice`` key identifying a contiguous range of a group's rows within one partition."""
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    return partitioned.withColumn(
        "slice", F.struct(*group_cols, F.spark_partition_id().alias("number"))
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Add each row's ``position`` within its group, and the group size as ``group_rows``.

    For each column X in ``sum_cols``, also add the cumulative sum ``running_X`` and the group
    total ``group_X``. These input columns must not contain nulls.
    """
    measures = ["rows", *sum_cols]
    sliced = materialize(assign_sorted_slices(df, group_cols, order_by)).withColumn(
        "rows", F.lit(1)
    )
    preceding_slices = _across_slices(group_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    all_slices = preceding_slices.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_offsets = (
        sliced.groupBy("slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "slice",
            *(
                F.sum(name).over(preceding_slices).alias(f"running_{name}")
                for name in measures
            ),
            *(F.sum(name).over(all_slices).alias(f"group_{name}") for name in measures),
        )
    )
    running_window = _slice_window(order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        sliced.join(slice_offsets, "slice")
        .withColumns(running_totals)
        .withColumnRenamed("running_rows", "position")
        .drop("slice", "rows")
    )


def build_version_history(
    states: DataFrame, key: str, tracked_cols: Sequence[str], tie_break: str
) -> DataFrame:
    """Build an SCD Type 2 history from each key's states, ordered by ``valid_from``.

    A new ``version`` starts only when ``tracked_cols`` differ from the previous state. ``valid_to``
    is the start of the next version. A null ``valid_from`` marks the initial state.
    """
    order_by = ["valid_from", tie_break]
    within_slice = _slice_window(order_by)
    across_slices = _across_slices([key])
    sliced = materialize(assign_sorted_slices(states, [key], order_by)).withColumn(
        "state", F.struct(*tracked_cols)
    )

    previous_states = (
        sliced.groupBy("slice")
        .agg(F.max_by("state", F.struct(*order_by)).alias("last_state"))
        .select("slice", F.lag("last_state").over(across_slices).alias("previous"))
    )
    versions = materialize(
        sliced.join(previous_states, "slice")
        .withColumn(
            "previous", F.coalesce(F.lag("state").over(within_slice), "previous")
        )
        .where("NOT (state <=> previous)")
        .drop("state", "previous")
    )

    slice_boundaries = (
        versions.groupBy("slice")
        .agg(F.count("*").alias("versions"), F.min("valid_from").alias("start"))
        .select(
            "slice",
            (F.sum("versions").over(across_slices) - F.col("versions")).alias(
                "earlier_versions"
            ),
            F.lead("start").over(across_slices).alias("next_start"),
        )
    )
    return versions.join(slice_boundaries, "slice").select(
        *states.columns,
        (F.col("earlier_versions") + F.row_number().over(within_slice))
        .cast("int")
        .alias("version"),
        F.coalesce(F.lead("valid_from").over(within_slice), "next_start").alias(
            "valid_to"
        ),
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    Spark pushes a window group limit below the shuffle only up to a configured threshold.
    For larger limits, the groups are ranked in slices.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        rank_window = Window.partitionBy(*group_cols).orderBy(*order_by)
        ranked = df.withColumn("position", F.row_number().over(rank_window))
    else:
        ranked = add_running_totals(df, group_cols, order_by)
    top_rows = ranked.where(F.col("position") <= limit)
    return top_rows.select(*df.columns, F.col("position").cast("int"))


def _slice_window(order_by: Order) -> WindowSpec:
    return Window.partitionBy("slice").orderBy(*order_by)


def _across_slices(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(f"slice.{name}" for name in group_cols)).orderBy(
        "slice.number"
    )
