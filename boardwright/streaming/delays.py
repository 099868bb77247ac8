"""Track order arrival delays, which indicate how long a period's metrics will keep changing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from boardwright.operators.incremental import upsert_totals
from boardwright.sources.store import TableStore, Transaction
from boardwright.sources.tables import Source
from boardwright.streaming.feeds import DEFAULT_BATCHES, Replay
from boardwright.streaming.orders import DAYS_UNTIL_LATE
from boardwright.streaming.sinks import commit_batches


def maintain_order_delays(orders: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``order_delays``, with one row per arrival date.

    Each batch is added to the stored daily totals, so a file is counted however late it arrives.
    """
    days_late = F.datediff("loaded_at", "order_date")

    def merge_batch(batch: DataFrame, pending: Transaction) -> None:
        daily_metrics = batch.groupBy(F.to_date("loaded_at").alias("day")).agg(
            F.count("*").alias("received"),
            F.count_if(F.col("order_date").isNull()).alias("undated"),
            F.count_if(days_late < 0).alias("postdated"),
            F.count_if(days_late > DAYS_UNTIL_LATE).alias("late"),
            F.max(days_late).alias("most_days_late"),
        )
        upsert_totals(
            pending, "order_delays", daily_metrics, ["day"], maxima=["most_days_late"]
        )

    return commit_batches(orders.select("order_date", "loaded_at"), store, merge_batch)


def stream_order_delays(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Replay orders and return daily counts of late, undated and postdated rows.

    Unlike in ``stream_daily_orders``, ``day`` is the arrival date, so upstream problems show up on
    the day they occur.
    """
    store = TableStore(spark, output)
    replay = Replay(spark, source, store.root, batches)
    replay.run(maintain_order_delays(replay.stream("sales_orders"), store))
    return store.read("order_delays")
