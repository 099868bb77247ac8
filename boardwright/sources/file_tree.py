"""Distributed listing, reading and writing of whole text files in a folder tree.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and its
writers generate their own file names. Neither suits a repository, so tasks use Arrow file systems.
"""

from __future__ import annotations

import os
import posixpath
import re
import secrets
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardwright.functions.reports import manifest_path, source_path
from boardwright.sources.folder import Folder

_CONCURRENT_REQUESTS_PER_TASK = 8
_FILES_PER_BATCH = 256
_PATHS_PER_BATCH = 10_000
_LISTING_SCHEMA = "path string, is_folder boolean"


def repartition_paths(rows: DataFrame, partition_col: str = "path") -> DataFrame:
    """Repartition by a column with a fixed partition count, since each file is a slow request."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), partition_col
    )


def list_files(spark: SparkSession, root: str, below: str = "") -> DataFrame:
    """Return the ``path``, relative to ``root``, of every file under the subfolder ``below``.

    Listing a folder is a single file system call, so one task lists the top level. Its entries are
    repartitioned and their subtrees listed in parallel. ``root`` must exist; ``below`` need not.
    """
    root_folder = Folder(spark, root)
    if not root_folder.exists("."):
        raise FileNotFoundError(f"no such folder: {root}")
    uri = root_folder.uri
    seed_df = spark.range(1, numPartitions=1).select(
        F.lit(below).alias("path"), F.lit(True).alias("is_folder")
    )
    top_level_df = seed_df.mapInArrow(
        lambda batches: _expand_folders(batches, uri, recursive=False), _LISTING_SCHEMA
    )
    return (
        repartition_paths(top_level_df)
        .mapInArrow(
            lambda batches: _expand_folders(batches, uri, recursive=True),
            _LISTING_SCHEMA,
        )
        .where("NOT is_folder")
        .select("path")
    )


def read_files(
    paths: DataFrame, root: str, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the ``path`` and full, unmodified ``content`` of each given file under ``root``.

    To read several files per row, use ``columns`` to map each path column to its content column.
    """
    columns = columns or {"path": "content"}
    uri = Folder(paths.sparkSession, root).uri
    schema = ", ".join(
        f"{path_col} string, {content_col} binary"
        for path_col, content_col in columns.items()
    )
    files = paths.select(*columns).mapInArrow(
        lambda batches: _read_file_batches(batches, uri, columns), schema
    )
    return files.withColumns(
        {name: F.col(name).cast("string") for name in columns.values()}
    )


def read_text_files(
    spark: SparkSession, root: str, below: str = "", wanted: Column | None = None
) -> DataFrame:
    """Read a folder tree as one row per file, opening only paths matching the ``wanted`` filter."""
    paths = list_files(spark, root, below)
    return read_files(paths if wanted is None else paths.where(wanted), root)


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` as UTF-8 to its ``path`` under ``root``.

    Each file is renamed into place once complete, so task retries and reruns are idempotent.
    """
    root_folder = Folder(files.sparkSession, root)
    root_folder.create(".")
    uri = root_folder.uri
    keyed_df = files.select(
        "path", F.col("content").cast("binary"), _write_partition_key().alias("group")
    )
    partitioned_df = repartition_paths(keyed_df, "group").drop("group")
    write_counts = partitioned_df.mapInArrow(
        lambda batches: _write(batches, uri), "files bigint"
    )
    write_counts.write.format("noop").mode("append").save()


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """Resolve a folder URI to its Arrow file system and path. For use on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def write_file_atomically(
    files: FileSystem, path: str, content: bytes, make_folder: bool = True
) -> None:
    """Write to a temporary file, then rename it to ``path``. For use on executors."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{secrets.token_hex(16)}.draft"
    if make_folder:
        files.create_dir(folder)
    with files.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    files.move(temp_path, path)


def _write_partition_key() -> Column:
    """Return a key that co-locates a report's source and manifest so one task creates their folder.

    Other files are partitioned by their own path, because a folder can be arbitrarily large.
    """
    path = F.col("path")
    report_name = F.substring_index(F.substring_index(path, "/", 2), "/", -1)
    return F.hash(
        F.when(path == manifest_path(report_name), source_path(report_name)).otherwise(
            path
        )
    )


@contextmanager
def _request_mapper(files: FileSystem) -> Iterator[Callable[..., Iterator]]:
    """Yield a threaded ``map`` for remote I/O, or the built-in, which is faster on local disks."""
    with ThreadPoolExecutor(_CONCURRENT_REQUESTS_PER_TASK) as pool:
        yield map if isinstance(files, LocalFileSystem) else pool.map


def _expand_folders(
    batches: Iterator[pa.RecordBatch], uri: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    fs, root = open_folder(uri)

    def expand_entry(entry: dict) -> Iterable[dict]:
        if not entry["is_folder"]:
            return [entry]
        folder = posixpath.join(root, entry["path"])
        if isinstance(fs, LocalFileSystem) and not recursive and os.path.isdir(folder):
            # Unlike Arrow's listing, os.scandir yields entries lazily.
            children = ((item.path, item.is_dir()) for item in os.scandir(folder))
        else:
            selector = FileSelector(folder, allow_not_found=True, recursive=recursive)
            infos = fs.get_file_info(selector)
            children = ((info.path, info.type == FileType.Directory) for info in infos)
        return (
            {"path": path[len(root) + 1 :], "is_folder": is_folder}
            for path, is_folder in children
        )

    with _request_mapper(fs) as map_requests:
        for batch in _split_batches(batches):
            listing = chain.from_iterable(map_requests(expand_entry, batch.to_pylist()))
            for entries in batched(listing, _PATHS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entries), batch.schema)


def _read_file_batches(
    batches: Iterator[pa.RecordBatch], uri: str, columns: Mapping[str, str]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(uri)

    def read_file(path: str) -> bytes:
        with fs.open_input_stream(
            _resolve_path(root, path), compression=None
        ) as stream:
            return stream.readall()

    with _request_mapper(fs) as map_requests:
        for batch in _split_batches(batches, _FILES_PER_BATCH // len(columns)):
            arrays = {}
            for path_col, content_col in columns.items():
                arrays[path_col] = batch[path_col]
                arrays[content_col] = pa.array(
                    map_requests(read_file, batch[path_col].to_pylist()), pa.binary()
                )
            yield pa.record_batch(arrays)


def _write(batches: Iterator[pa.RecordBatch], uri: str) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(uri)
    write_file = partial(write_file_atomically, fs, make_folder=False)
    with _request_mapper(fs) as map_requests:
        for batch in _split_batches(batches):
            paths = [_resolve_path(root, path) for path in batch["path"].to_pylist()]
            list(
                map_requests(fs.create_dir, {path.rpartition("/")[0] for path in paths})
            )
            results = list(
                map_requests(write_file, paths, batch["content"].to_pylist())
            )
            yield pa.record_batch({"files": [len(results)]})


def _split_batches(
    batches: Iterator[pa.RecordBatch], rows: int = _FILES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), rows):
            yield batch.slice(offset, rows)


def _resolve_path(root: str, path: str) -> str:
    if not {"", ".", ".."}.isdisjoint(path.split("/")):
        raise ValueError(f"not a plain relative path: {path!r}")
    return f"{root}/{path}"
