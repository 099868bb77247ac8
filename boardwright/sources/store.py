"""Versioned storage for a job's output tables, with atomic multi-table commits.

Plain Parquet supports neither row updates nor atomic table replacement. Each write therefore goes
to a new folder, and a numbered JSON commit file, written last, lists the folders of each table::

    commits/00000003.json
    tables/NAME/RANDOM/part-*.parquet

Uncommitted output from an interrupted job is never read. No files are deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from boardwright.sources.folder import Folder
from boardwright.sources.tables import create_empty_df
from boardwright.sources.workspace import new_output_path

# A table that has grown to this many folders is compacted before the next write.
MAX_FOLDERS = 32

_SEQUENCE = "_sequence"
_DELETED = "_deleted"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableMetadata:
    """A table's base data in ``folders`` and deltas in ``recent``: appends or upserts by ``keys``."""

    schema: dict[str, Any]
    folders: list[str] = field(default_factory=list)
    recent: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class _Snapshot:
    """A consistent snapshot of the tables under a root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.progress: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str, default: DataFrame | None = None) -> DataFrame:
        """Return a table's current rows, or ``default`` if the table doesn't exist."""
        if name not in self:
            if default is None:
                raise LookupError(
                    f"{self.root} has no table {name!r}, only {sorted(self._tables)}"
                )
            return default
        table = self._tables[name]
        if not table.keys:
            return self._scan(
                StructType.fromJson(table.schema), table.folders + table.recent
            )
        base_df = self._scan(StructType.fromJson(table.schema), table.folders)
        schema = StructType.fromJson(table.schema).add(_DELETED, "boolean")
        changes_df = self._scan(schema.add(_SEQUENCE, "integer"), table.recent)
        latest_first = Window.partitionBy(*table.keys).orderBy(
            F.desc(_SEQUENCE), _DELETED
        )
        upserts_df = (
            changes_df.withColumn(_SEQUENCE, F.row_number().over(latest_first))
            .where(f"{_SEQUENCE} = 1 AND NOT {_DELETED}")
            .drop(_SEQUENCE, _DELETED)
        )
        join_condition = [
            base_df[key].eqNullSafe(changes_df[key]) for key in table.keys
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            upserts_df
        )

    def _scan(self, schema: StructType, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{f}" for f in folders)
        )


class Transaction(_Snapshot):
    """Staged writes that are visible only to this transaction until the store commits them."""

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``rows`` and return the written data."""
        folder = self._write(name, rows, partition_by)
        self._tables[name] = _TableMetadata(rows.schema.jsonValue(), [folder])
        return self.read(name)

    def clear(self, name: str, schema: StructType) -> None:
        """Create or truncate a table, using the given schema."""
        self._tables[name] = _TableMetadata(schema.jsonValue())

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table without keys and return the written data."""
        table = self._with_room(name, rows)
        folder = self._write(name, rows)
        self._tables[name] = replace(table, recent=[*table.recent, folder])
        return self._scan(rows.schema, [folder])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        deleted: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``rows``, one per key.

        Only changes are written, except that every :data:`MAX_FOLDERS`-th write first compacts the
        whole table. The table adopts the schema of ``rows``; new columns are null in existing rows.
        """
        table = self._with_room(name, rows)
        changes_df = rows.withColumn(_DELETED, F.lit(False))
        if deleted is not None:
            tombstones_df = deleted.select(*keys, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        folder = self._write(
            name, changes_df.withColumn(_SEQUENCE, F.lit(len(table.recent)))
        )
        self._tables[name] = _TableMetadata(
            rows.schema.jsonValue(), table.folders, [*table.recent, folder], list(keys)
        )

    def _with_room(self, name: str, rows: DataFrame) -> _TableMetadata:
        """Return table metadata, compacting if needed. Merging appends doesn't rewrite base data."""
        table = self._tables.setdefault(name, _TableMetadata(rows.schema.jsonValue()))
        if len(table.folders) + len(table.recent) < MAX_FOLDERS:
            return table
        if table.keys or len(table.recent) <= len(table.folders):
            self.replace(name, self.read(name))
        else:
            compacted_folder = self._write(
                name, self._scan(StructType.fromJson(table.schema), table.recent)
            )
            self._tables[name] = _TableMetadata(
                table.schema, [*table.folders, compacted_folder]
            )
        return self._tables[name]

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        folder = f"tables/{name}/{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.root}/{folder}")
        return folder


class TableStore(_Snapshot):
    """The tables in ``root`` (default: a new shared folder) as of their latest commit.

    Reads use snapshot isolation: the store stays on that version until it makes its own commit.
    ``progress`` holds commit metadata, such as the last completed batch. Only one writer is
    supported at a time, and a commit based on a stale snapshot is rejected. Pass an earlier
    ``version`` for time travel.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, version: int | None = None
    ) -> None:
        super().__init__(spark, (root or new_output_path(spark)).rstrip("/"))
        self._folder = Folder(spark, self.root)
        self.version = self._latest_version() if version is None else version
        if self.version:
            commit = json.loads(self._folder.read_text(_commit_file(self.version)))
            self.progress = commit["progress"]
            self._tables = {
                name: _TableMetadata(**table)
                for name, table in commit["tables"].items()
            }

    @contextmanager
    def transaction(self, **progress: Any) -> Iterator[Transaction]:
        """Yield a transaction and commit its writes with ``progress``, unless the block raises."""
        txn = Transaction(self.spark, self.root)
        txn.progress = {**self.progress, **progress}
        txn._tables = dict(self._tables)
        yield txn
        tables = {name: asdict(table) for name, table in txn._tables.items()}
        commit = json.dumps({"progress": txn.progress, "tables": tables})
        self._folder.write_once(_commit_file(self.version + 1), commit)
        self.version += 1
        self.progress, self._tables = txn.progress, txn._tables
        _log.info(
            "Committed version %d of %s in %s", self.version, sorted(tables), self.root
        )

    def save(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a single table in its own transaction and return the written data."""
        with self.transaction() as txn:
            return txn.replace(name, rows, partition_by)

    def folders_in_use(self) -> list[str]:
        """Return the folders referenced by this version, which any cleanup must retain."""
        tables = self._tables.values()
        return [
            f"{self.root}/{folder}"
            for table in tables
            for folder in table.folders + table.recent
        ]

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""
        low, high = 0, 1
        while self._folder.exists(_commit_file(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.exists(_commit_file(mid)):
                low = mid
            else:
                high = mid
        return low


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"
