"""Streaming sinks with exactly-once semantics across query restarts."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.workspace import temporary_results

_log = logging.getLogger(__name__)


def commit_batches(
    stream: DataFrame,
    store: TableStore,
    merge_batch: Callable[[DataFrame, Transaction], None],
) -> DataStreamWriter:
    """Run ``merge_batch`` on each micro-batch in a transaction that also records the batch ID.

    Spark may replay the last batch after a restart. If already committed, it is written to a no-op
    sink so that upstream stateful operators can update their state. A store supports one stream.

    Spark cannot push column pruning through ``foreachBatch``, so select only the columns that
    ``merge_batch`` needs in ``stream``.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.progress.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the checkpoint in {store.root} is older than its tables"
            )
        if batch_id == last_committed_id:
            _log.info("Batch %d is already in %s", batch_id, store.root)
            batch.write.format("noop").mode("append").save()
            return
        with temporary_results(), store.transaction(batch=batch_id) as pending:
            merge_batch(batch, pending)

    writer = stream.writeStream.foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.root}/checkpoints/tables")


def append_to_folder(
    stream: DataFrame, store: TableStore, folder_name: str
) -> DataStreamWriter:
    """Append a stream to the plain Parquet folder ``folder_name`` under the store's root."""
    return (
        stream.writeStream.format("parquet")
        .option("path", f"{store.root}/{folder_name}")
        .option("checkpointLocation", f"{store.root}/checkpoints/{folder_name}")
    )
