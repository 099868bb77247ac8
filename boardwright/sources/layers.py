"""Expose the output tables of upstream jobs as inputs to downstream jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from boardwright.sources.schemas import OPTIONAL_TABLES, SCHEMAS
from boardwright.sources.store import TableStore
from boardwright.sources.tables import (
    Source,
    read_raw_table,
    read_optional_table,
    read_table,
)


class LayeredSource(Mapping[str, DataFrame]):
    """A source whose tables are overridden by same-named tables in upstream jobs' ``outputs``.

    For example, publishing writes ``report_registry`` and loading writes ``order_details``. Jobs
    using this source read those instead of the originals. Later outputs take precedence.
    """

    def __init__(
        self, spark: SparkSession, source: Source, outputs: Sequence[str]
    ) -> None:
        self._spark = spark
        self._source = source
        self._stores = [TableStore(spark, output) for output in outputs]
        for store in self._stores:
            if not store.version:
                raise FileNotFoundError(f"no job has stored tables in {store.root}")

    def __getitem__(self, table: str) -> DataFrame:
        for store in reversed(self._stores):
            if table in store:
                return store.read(table)
        if table in OPTIONAL_TABLES:
            return read_optional_table(self._spark, self._source, table)
        reader = read_table if table in SCHEMAS else read_raw_table
        return reader(self._spark, self._source, table)

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)
