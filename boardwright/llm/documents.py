"""Shared Spark helpers for corpus operators: keys, size-checked broadcasts and worker state."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20

# Higher than Spark's default broadcast threshold, because the alternative is shuffling full texts.
BROADCAST_BYTES = 32 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(column: str = "text") -> Column:
    """Return the text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_key() -> Column:
    """Build a non-null 12-byte key that distinguishes texts even if ``doc_id`` is duplicate or null.

    Both hashes include the text, since one id may have more texts than 32 bits can distinguish.
    """
    return F.struct(
        F.xxhash64("doc_id", "text").alias("id"),
        F.hash("doc_id", "text").alias("checksum"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it is not a substring of any column name in ``rows``."""
    while any(name in column.lower() for column in rows.columns):
        name += "_"
    return name


def is_broadcast_enabled(spark: SparkSession) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return not spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most :data:`BROADCAST_BYTES`.

    If it is larger or broadcast joins are disabled, return it unchanged for a shuffle join.
    """
    if not is_broadcast_enabled(df.sparkSession):
        return df
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if total_bytes <= BROADCAST_BYTES else df


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already sets a limit.

    Memory usage is a multiple of the batch size, and Spark's default only suits short rows.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` over small batches, releasing unused memory between them."""
    configure_arrow_batch_size(rows.sparkSession)

    def iter_with_memory_release(batches: Batches) -> Batches:
        for batch in batches:
            _release_memory()
            yield batch

    def process_partition(batches: Batches) -> Batches:
        yield from function(iter_with_memory_release(batches))
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def add_batch_columns(
    rows: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], list[pa.Array]],
    **output_types: str,
) -> DataFrame:
    """Add the columns in ``output_types`` by applying ``compute`` to batches of ``input_col``."""
    configure_arrow_batch_size(rows.sparkSession)
    names = list(output_types)

    def compute_columns(batch):
        _release_memory()
        return pa.StructArray.from_arrays(compute(batch), names)

    udf = F.arrow_udf(
        compute_columns,
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items()),
    )
    # Prevent the optimizer from re-evaluating the UDF for each filter on its result.
    nondeterministic_udf = udf.asNondeterministic()
    struct_df = rows.drop(*names).withColumn(names[0], nondeterministic_udf(input_col))
    return struct_df.withColumns({name: F.col(names[0])[name] for name in names})


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[bytes], T], payload: bytes
) -> Callable[[], T]:
    """Return a getter that lazily builds ``factory(payload)``, such as a vocabulary, per worker.

    The result is cached in a broadcast value, which Python workers reuse across a job's tasks.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": payload})

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["definition"])
        return state["built"]

    return get_or_create


def _release_memory() -> None:
    """Release unused Arrow pool memory so that reused workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
