"""Deduplicate payments at ingestion.

Raw payment attempts arrive as a stream of files, in any order and any
micro-batch split.  Each micro-batch is staged, reduced to its own first
successful payment per order, and merged into the stored settlements table:
the stored winners of the touched buckets are re-ranked together with the new
candidates, and only those buckets are rewritten.  Because the kept payment
is a minimum over (capture time, NULLs last; payment id), a late row with an
earlier capture replaces the stored winner, and the final table equals the
batch rule over all rows whatever the arrival order.

Restarts resume from the stream checkpoint; a micro-batch replayed after a
failure rewrites the same buckets with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashbridge.operators.settlement import SETTLEMENT_COLUMNS, keep_first_per_order, successful
from cashbridge.sources.feeds import RAW_PAYMENTS
from cashbridge.sources.staging import stage_payments
from cashbridge.sources.streams import BucketedTable, read_feed_stream


class SettlementIngest:
    """Keeps a bucketed settlements table current from a stream of raw payments."""

    def __init__(self, spark: SparkSession, store_root: str, buckets: int | None = None):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.table = BucketedTable(spark, f"{self.root}/settlements", "order_id", buckets)

    def merge_batch(self, raw_batch: DataFrame, batch_id: int) -> None:
        candidates = keep_first_per_order(
            successful(stage_payments(raw_batch)).select(*SETTLEMENT_COLUMNS)
        )
        candidates = self.table.with_bucket(candidates)
        touched = [r["bucket"] for r in candidates.select("bucket").distinct().collect()]
        if not touched:
            return
        stored = self.table.read_buckets(touched)
        pool = candidates if stored is None else candidates.unionByName(stored.select(candidates.columns))
        merged = self.table.with_bucket(keep_first_per_order(pool.drop("bucket")))
        self.table.replace_buckets(merged, f"{batch_id:020d}")

    def run(self, location: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Process every file available at ``location`` and return the settlements."""
        stream = read_feed_stream(self.spark, location, RAW_PAYMENTS, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, epoch: self.merge_batch(df, epoch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        return self.table.read().select(*SETTLEMENT_COLUMNS)
