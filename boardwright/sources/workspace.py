"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from boardwright.sources.folder import ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    Only local sessions fall back to a temporary directory, since their tasks share a filesystem.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="boardwright-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession) -> str:
    """Return a unique path under the shared folder for persistent output."""
    return f"{get_shared_folder(spark)}/boardwright/outputs/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **options: str | int) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the optimizer an accurate size for planning broadcast
    joins. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    scratch = ScratchFolder(spark, f"{get_shared_folder(spark)}/boardwright/scratch")
    if cleanup := _cleanup.get():
        cleanup.callback(scratch.remove)
    rows.write.options(**options).parquet(scratch.path)
    return spark.read.schema(rows.schema).parquet(scratch.path)


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete the files written by :func:`materialize` within the block.

    A job's DataFrame may still depend on these files, so save or collect it inside the block.
    """
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
