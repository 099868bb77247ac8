"""Size shuffle partitions by row count without modifying the caller's session."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

# Shuffle data is compressed, so the AQE coalescing target allows only a few bytes per row.
_MERGED_BYTES_PER_ROW = 8

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def estimate_partition_count(spark: SparkSession, rows: int) -> int:
    """Allow one partition per :data:`ROWS_PER_TASK` rows, with the session's count as a minimum."""
    return max(
        rows // ROWS_PER_TASK + 1, int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))
    )


def with_sized_shuffle_partitions(
    df: DataFrame, input_row_count: int, merge: bool = True
) -> DataFrame:
    """Return ``df`` configured with one shuffle partition per :data:`ROWS_PER_TASK` input rows.

    Unlike ``repartition``, this preserves map-side aggregation, including for hot keys.
    Set ``merge=False`` to disable AQE partition coalescing when a join fans out the shuffled rows,
    since the shuffle size then underestimates the work.
    """
    if input_row_count <= ROWS_PER_TASK:
        return df
    spark = df.sparkSession
    num_partitions = estimate_partition_count(spark, input_row_count)
    advisory_bytes = str(ROWS_PER_TASK * _MERGED_BYTES_PER_ROW)
    overrides = {
        _SHUFFLE_PARTITIONS_SETTING: str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": advisory_bytes,
    }
    if not merge:
        overrides["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    return transfer_to_session(df, clone_session(spark, overrides))


def clone_session(parent: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``parent`` and apply ``overrides``."""
    spark = parent.newSession()
    for key, value in {**parent.conf.getAll, **overrides}.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)
    return spark


def transfer_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind ``rows`` to ``spark`` via a global temp view, the only way to share across sessions."""
    view_name = f"handover_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    database = spark.conf.get("spark.sql.globalTempDatabase")
    transferred = spark.table(f"{database}.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return transferred
