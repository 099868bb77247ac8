"""Read and replay tables as Parquet file streams."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.functions.calendar import to_calendar_seconds
from boardwright.sources.folder import Folder
from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.tables import Source, read_table

DEFAULT_BATCHES = 3

_SCHEDULE_FILE = "schedule.json"


def read_feed(
    spark: SparkSession, folder: str, table: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Stream Parquet files recursively from ``folder`` using the table's declared schema.

    A backlog is processed in batches of at most ``max_batch_bytes``. Files are never split across
    batches, so a larger file gets its own batch.
    """
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": max_batch_bytes}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(folder)


def union_orders_and_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Union orders and lines with an ``is_order`` flag so that they share micro-batches."""
    return orders.withColumn("is_order", F.lit(True)).unionByName(
        lines.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )


class Replay:
    """Replay stored tables through streaming queries in arrival order.

    The tables' combined arrival time range is split into equal periods. After each period is
    delivered, the queries run from their checkpoints until they catch up. Replaying into the same
    ``folder`` resumes the previous run with its original data and periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        batches: int = DEFAULT_BATCHES,
    ) -> None:
        if batches < 1:
            raise ValueError(f"batches must be at least 1, not {batches}")
        self._spark = spark
        self._source = source
        self._root = f"{folder}/feeds"
        self._folder = Folder(spark, self._root)
        self._batches = batches
        self._tables: dict[str, DataFrame] = {}

    def stream(self, table: str) -> DataFrame:
        """Register ``table`` for replay and return its streaming DataFrame."""
        self._tables[table] = read_table(self._spark, self._source, table)
        self._folder.create(table)
        return read_feed(self._spark, f"{self._root}/{table}", table)

    def run(self, *writers: DataStreamWriter) -> None:
        """Deliver all periods, blocking until the ``writers`` have processed them."""
        if not self._folder.exists(_SCHEDULE_FILE):
            self._stage()
        schedule = json.loads(self._folder.read_text(_SCHEDULE_FILE))
        for period in range(schedule["periods"]):
            for table in self._tables:
                self._deliver(schedule["staging"], table, period)
            queries = [writer.trigger(availableNow=True).start() for writer in writers]
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()

    def _stage(self) -> None:
        """Stage all tables partitioned by period, then record the staging path in the schedule."""
        arrival_bounds = [
            bound for df in self._tables.values() for bound in _arrival_range(df)
        ] or [0]
        period_seconds = (
            max(arrival_bounds) - min(arrival_bounds)
        ) // self._batches + 1
        staging_dir = f"staging/{uuid.uuid4().hex}"
        for table, df in self._tables.items():
            period = F.floor(
                (to_calendar_seconds(_arrival_column(df)) - min(arrival_bounds))
                / period_seconds
            )
            writer = df.withColumn("period", period).write.partitionBy("period")
            writer.parquet(f"{self._root}/{staging_dir}/{table}")
        schedule = {"staging": staging_dir, "periods": self._batches}
        self._folder.write_once(_SCHEDULE_FILE, json.dumps(schedule))

    def _deliver(self, staging_dir: str, table: str, period: int) -> None:
        if self._folder.exists(f"{table}/{period}"):
            return
        partition_path = f"{staging_dir}/{table}/period={period}"
        if not self._folder.exists(partition_path):
            self._tables[table].limit(0).write.parquet(f"{self._root}/{partition_path}")
        self._folder.rename(partition_path, f"{table}/{period}")


def _arrival_column(df: DataFrame) -> str:
    return "received_at" if "received_at" in df.columns else "loaded_at"


def _arrival_range(df: DataFrame) -> list[int]:
    """Return the first and last arrival times in seconds, or an empty list for an empty table."""
    bounds = df.agg(
        F.min(_arrival_column(df)).alias("first"),
        F.max(_arrival_column(df)).alias("last"),
    )
    bounds_in_seconds = bounds.withColumns(
        {name: to_calendar_seconds(name) for name in bounds.columns}
    )
    return list(bounds_in_seconds.dropna().first() or [])
