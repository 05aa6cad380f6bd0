"""Windowed gateway metrics kept current from a stream of payment attempts.

Both streams aggregate in event-time windows with Spark's streaming state and
no watermark: a late attempt reopens its window, and nothing is dropped.  The
state holds one row per (window, group) - bounded by the calendar span times
the number of currencies or methods, not by the number of payments.

Each micro-batch emits the windows it changed (update mode); ``foreachBatch``
upserts them into a small table that is republished as a whole per batch
under a commit marker named by the batch id, so a replayed batch republishes
the same contents and readers never see a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, ratio
from cashbridge.operators.settlement import successful
from cashbridge.sources.feeds import RAW_PAYMENTS
from cashbridge.sources.sinks import TableStore
from cashbridge.sources.staging import stage_payments
from cashbridge.sources.streams import read_feed_stream


def hourly_cash(payments: DataFrame) -> DataFrame:
    """Captured cash per currency in tumbling one-hour windows (batch or stream)."""
    captured = successful(payments).where(F.col("processed_at").isNotNull())
    return captured.groupBy(F.window("processed_at", "1 hour"), "currency").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("payment_amount").cast(MONEY_TOTAL).alias("amount"),
        F.sum(F.coalesce(F.col("gateway_fee"), F.lit(0))).cast(MONEY_TOTAL).alias("fees"),
    ).select(F.col("window.start").alias("window_start"), "currency", "payments", "amount", "fees")


def sliding_failure_rates(payments: DataFrame) -> DataFrame:
    """Failure rate per method in one-hour windows sliding every fifteen minutes."""
    return payments.groupBy(
        F.window("attempted_at", "60 minutes", "15 minutes"), "payment_method"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        F.count_if(F.col("payment_status") == "failed").cast("bigint").alias("failed"),
    ).select(
        F.col("window.start").alias("window_start"),
        "payment_method",
        "attempts",
        "failed",
        ratio("failed", "attempts").alias("failure_rate"),
    )


class WindowedMetric:
    """Runs one windowed aggregate over a payment stream into a keyed table."""

    def __init__(self, spark: SparkSession, store_root: str, name: str, keys: list[str], build):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.name = name
        self.keys = keys
        self.build = build
        self.store = TableStore(spark, f"{self.root}/table")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        current = None
        if self.store.current_run() is not None:
            current = self.store.read(self.name)
        merged = changed
        if current is not None:
            c, n = current.alias("c"), changed.select(*self.keys).alias("n")
            same = None
            for k in self.keys:
                eq = F.col(f"c.{k}").eqNullSafe(F.col(f"n.{k}"))
                same = eq if same is None else same & eq
            keep = c.join(n, same, "left_anti").select("c.*")
            merged = keep.unionByName(changed)
        self.store.publish({self.name: merged}, run_id=f"{batch_id:020d}")

    def run(self, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = stage_payments(read_feed_stream(self.spark, location, RAW_PAYMENTS, max_files_per_trigger))
        query = (
            self.build(stream)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, epoch: self.upsert(df, epoch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.store.read(self.name)


def hourly_gateway_cash_stream(spark: SparkSession, location: str, store_root: str, max_files_per_trigger=None) -> DataFrame:
    metric = WindowedMetric(spark, store_root, "hourly_gateway_cash", ["window_start", "currency"], hourly_cash)
    return metric.run(location, max_files_per_trigger)


def failure_rate_sliding_stream(spark: SparkSession, location: str, store_root: str, max_files_per_trigger=None) -> DataFrame:
    metric = WindowedMetric(
        spark, store_root, "failure_rate_sliding", ["window_start", "payment_method"], sliding_failure_rates
    )
    return metric.run(location, max_files_per_trigger)
