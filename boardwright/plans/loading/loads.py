"""Split tables into incremental loads by ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwright.functions.calendar import timestamp_ntz_literal
from boardwright.sources.store import TableStore, Transaction

# Key in a store's progress metadata that holds the watermark of each feed.
WATERMARKS_TABLE = "feed_marks"


class LoadInterval(NamedTuple):
    """A range of ``loaded_at`` values, from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: datetime
    stop: datetime

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows loaded within this interval."""
        start, stop = map(timestamp_ntz_literal, self)
        return df.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < stop))


def split_into_loads(df: DataFrame, cutoffs: Sequence[date]) -> list[LoadInterval]:
    """Split a table's ``loaded_at`` range at ``cutoffs``. An empty table yields one empty load."""
    max_loaded_at = df.agg(F.max("loaded_at")).first()[0]
    end = max_loaded_at + timedelta.resolution if max_loaded_at else datetime.min
    cutoff_times = sorted({datetime.combine(day, time.min) for day in cutoffs})
    bounds = [datetime.min, *(cutoff for cutoff in cutoff_times if cutoff < end), end]
    return [LoadInterval(start, stop) for start, stop in pairwise(bounds)]


class IncrementalFeed:
    """An append-only table that a store consumes exactly once, however far it lags behind others.

    The store's watermark is the latest ``loaded_at`` consumed, along with the count of older rows.
    Rows at the watermark are also stored, since more may still arrive with the same timestamp.
    """

    def __init__(
        self, store: TableStore, name: str, rows: DataFrame, stops: Sequence[datetime]
    ):
        self._store = store
        self._name = name
        self._rows = rows
        loaded_at = F.col("loaded_at")
        times_before_stops = [
            F.when(loaded_at < timestamp_ntz_literal(stop), loaded_at) for stop in stops
        ]
        *extents, self._older_rows = rows.agg(
            *(F.struct(F.max(times), F.count(times)) for times in times_before_stops),
            F.count_if(loaded_at < timestamp_ntz_literal(self._mark[0])),
        ).first()
        self._extents = dict(zip(stops, extents))
        self._passed_rows = self._older_rows

    def was_backdated(self) -> bool:
        """Return whether rows older than the watermark have arrived since it was set."""
        return self._older_rows > self._mark[1]

    def has_rows_before(self, stop: datetime) -> bool:
        """Return whether unconsumed rows exist before ``stop``, which must be one of ``stops``."""
        max_loaded_at = self._extents[stop][0]
        watermark = self._mark[0]
        if max_loaded_at == watermark:
            return not self._stragglers().isEmpty()
        return max_loaded_at is not None and max_loaded_at > watermark

    def most_rows_before(self, stop: datetime) -> int:
        """Return an upper bound on the unconsumed row count before ``stop``, one of ``stops``."""
        return max(self._extents[stop][1] - self._passed_rows, 0)

    def take(self, txn: Transaction, stop: datetime) -> DataFrame:
        """Return the unconsumed rows before ``stop``. The watermark advances on commit."""
        max_loaded_at, row_count = self._extents[stop]
        if max_loaded_at is None or max_loaded_at < self._mark[0]:
            return self._rows.limit(0)
        older_count = (
            row_count
            - txn.replace(f"newest_{self._name}", self._rows_at(max_loaded_at)).count()
        )
        self._passed_rows = older_count
        watermarks = txn.progress.get(WATERMARKS_TABLE, {})
        txn.progress[WATERMARKS_TABLE] = {
            **watermarks,
            self._name: [max_loaded_at.isoformat(), older_count],
        }
        new_rows = LoadInterval(self._mark[0] + timedelta.resolution, stop).rows_of(
            self._rows
        )
        return new_rows.union(self._stragglers())

    @property
    def _mark(self) -> tuple[datetime, int]:
        watermark, older_count = self._store.progress.get(WATERMARKS_TABLE, {}).get(
            self._name, (None, 0)
        )
        return (
            datetime.fromisoformat(watermark) if watermark else datetime.min
        ), older_count

    def _stragglers(self) -> DataFrame:
        """Return late-arriving rows whose timestamp equals the watermark."""
        consumed = self._store.read(f"newest_{self._name}", self._rows.limit(0))
        return self._rows_at(self._mark[0]).exceptAll(consumed)

    def _rows_at(self, timestamp: datetime) -> DataFrame:
        return self._rows.where(F.col("loaded_at") == timestamp_ntz_literal(timestamp))
