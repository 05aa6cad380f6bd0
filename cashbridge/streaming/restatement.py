"""Keep the by-month revenue report current as the four feeds stream in.

The four raw feeds are read as file streams and unioned into one stream of
tagged rows (each row carries its feed's columns in a struct named after the
feed), so a single query with a single checkpoint sees them in one order.
Each micro-batch:

1. upserts the incremental ledger (the orders the batch touches are rebuilt
   from their full history, so late refunds, shipments and payments restate
   the order's verdict);
2. recomputes the month postings of the touched buckets only - sales by month
   paid, refunds by month booked and by month of sale - and replaces those
   buckets' partial sums.

The report is the sum of the partial sums over buckets (buckets times months
rows), so any month, however old, is restated the moment a late row changes
one of its orders.  Restarts resume from the checkpoint; a replayed batch
rewrites the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL
from cashbridge.plans.incremental import IncrementalLedger
from cashbridge.plans.reports import _month_report, month_postings
from cashbridge.sources.feeds import FEED_TABLES
from cashbridge.sources.staging import stage_refunds
from cashbridge.sources.streams import BucketedTable, read_feed_stream


def tagged_feed_stream(
    spark: SparkSession, locations: dict[str, str], max_files_per_trigger: int | None = None
) -> DataFrame:
    """The four raw feeds as one stream of (feed, orders, payments, refunds, shipping) rows."""
    parts = []
    for feed, (_, schema) in FEED_TABLES.items():
        stream = read_feed_stream(spark, locations[feed], schema, max_files_per_trigger)
        cols = [F.lit(feed).alias("feed")]
        for other, (_, other_schema) in FEED_TABLES.items():
            if other == feed:
                cols.append(F.struct(*[F.col(c) for c in schema.fieldNames()]).alias(other))
            else:
                cols.append(F.lit(None).cast(other_schema).alias(other))
        parts.append(stream.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class MonthRevenueRestatement:
    """Maintains the by-month revenue report from streaming feeds."""

    def __init__(self, spark: SparkSession, store_root: str, buckets: int | None = None):
        self.spark = spark
        self.root = store_root.rstrip("/")
        self.ledger = IncrementalLedger(spark, f"{self.root}/ledger", buckets)
        self.partials = BucketedTable(spark, f"{self.root}/month_partials", "bucket", buckets)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            raw = {
                feed: batch.where(F.col("feed") == feed).select(f"{feed}.*")
                for feed in FEED_TABLES
            }
            self.ledger.apply_batch(f"{batch_id:020d}", raw)
            # A stop between the two steps leaves the ledger applied and the months to be restated.
            if not self.partials.has_batch(f"month-{batch_id:020d}"):
                _, touched = self.ledger.feeds.touched(raw)
                if touched:
                    self._restate(touched, batch_id)
        finally:
            batch.unpersist()

    def _restate(self, buckets: list[int], batch_id: int) -> None:
        ledger = self.ledger.ledger.read_buckets(buckets)
        refunds = stage_refunds(self.ledger.history("refunds", buckets))
        postings = month_postings(ledger, refunds, ["bucket"])
        sums = postings.groupBy("bucket", "month").agg(
            F.sum("gross").cast(MONEY_TOTAL).alias("gross"),
            F.sum("booked").cast(MONEY_TOTAL).alias("booked"),
            F.sum("matched").cast(MONEY_TOTAL).alias("matched"),
            F.lit(False).alias("is_marker"),
        )
        # One marker row per touched bucket, so a bucket whose postings all
        # disappeared is still replaced.
        zero = F.lit(0).cast(MONEY_TOTAL)
        markers = self.spark.createDataFrame([(int(b),) for b in buckets], "bucket int").select(
            "bucket",
            F.lit(None).cast("date").alias("month"),
            zero.alias("gross"),
            zero.alias("booked"),
            zero.alias("matched"),
            F.lit(True).alias("is_marker"),
        )
        self.partials.replace_buckets(sums.unionByName(markers), f"month-{batch_id:020d}")

    def run(self, locations: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
        stream = tagged_feed_stream(self.spark, locations, max_files_per_trigger)
        query = (
            stream.writeStream.foreachBatch(lambda df, epoch: self.apply(df, epoch))
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.report()

    def report(self) -> DataFrame:
        partials = self.partials.read().where(~F.col("is_marker"))
        return _month_report(partials, []).orderBy(F.col("month").asc_nulls_first())
