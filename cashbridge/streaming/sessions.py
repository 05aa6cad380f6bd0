"""Retry sessions kept current from a stream of payment attempts.

Sessions of an order depend only on that order's attempts, so each
micro-batch stores its raw rows, recomputes the sessions of just the orders
it touched from their full history with the same function the batch job
uses, and replaces those orders' sessions in a bucketed table.  The stored
result therefore equals the batch result whatever the arrival order or
micro-batch split, and a late attempt that bridges two sessions merges them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashbridge.operators.sessions import retry_sessions
from cashbridge.sources.feeds import RAW_PAYMENTS
from cashbridge.sources.staging import stage_payments
from cashbridge.sources.streams import BucketedTable, FeedHistory, read_feed_stream

SESSION_COLUMNS = ["order_id", "session_start", "session_end", "attempts", "failed", "succeeded"]


class RetrySessionStream:
    """Maintains retry sessions per order from streaming payment attempts."""

    def __init__(self, spark: SparkSession, store_root: str, buckets: int | None = None, gap_minutes: int = 30):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.gap_minutes = gap_minutes
        self.table = BucketedTable(spark, f"{self.root}/sessions", "order_id", buckets)
        self.history = FeedHistory(spark, f"{self.root}/history", {"payments": RAW_PAYMENTS}, self.table.buckets)

    def apply(self, raw_batch: DataFrame, batch_id: int) -> None:
        bid = f"{batch_id:020d}"
        if self.history.is_applied(bid):
            return
        raw_batch = raw_batch.persist()
        try:
            version = self.history.new_version(bid)
            self.history.append("payments", raw_batch, version)
            orders, touched = self.history.touched({"payments": raw_batch})
            if touched:
                rows = self.history.read("payments", touched, version).join(orders, "order_id", "left_semi")
                fresh = self.table.with_bucket(retry_sessions(stage_payments(rows), self.gap_minutes))
                stored = self.table.read_buckets(touched)
                if stored is not None:
                    kept = stored.join(orders, "order_id", "left_anti").select(fresh.columns)
                    fresh = kept.unionByName(fresh)
                self.table.replace_buckets(fresh, f"sessions-{bid}")
            self.history.mark_applied(bid, version)
        finally:
            raw_batch.unpersist()

    def run(self, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
        stream = read_feed_stream(self.spark, location, RAW_PAYMENTS, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, epoch: self.apply(df, epoch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().select(*SESSION_COLUMNS)
