"""Keep a stored ledger current as feed rows arrive in batches.

Layout under ``root`` (append-only: nothing is overwritten or deleted):

* ``feeds/`` - every raw row received, hash-bucketed by order id, one version
  per attempt to apply a batch, and a marker per applied batch
  (``sources.streams.FeedHistory``);
* ``ledger/`` - a bucketed table holding the current ledger rows.

Applying a batch: (1) append its raw rows as a new version; (2) find the
orders it touches; (3) rebuild the ledger rows of just those orders from
their full history - raw rows of applied batches plus this one, read from the
touched buckets only; (4) add a ledger version for the touched buckets that
keeps every other order as stored and replaces the touched orders' rows as a
whole; (5) mark the batch applied.  A batch already marked is skipped.  A
batch stopped part way is applied again from the start: its earlier raw rows
were never marked, so they are ignored, and the new ledger version supersedes
any earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashbridge.operators.ledger import LEDGER_COLUMNS
from cashbridge.plans.build import Reconciliation
from cashbridge.sources.feeds import FEED_TABLES, RawFeeds
from cashbridge.sources.streams import BucketedTable, FeedHistory


class IncrementalLedger:
    """A ledger table upserted by order as batches of raw feed rows arrive."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = BucketedTable(spark, f"{self.root}/ledger", "order_id", buckets)
        self.buckets = self.ledger.buckets
        schemas = {feed: schema for feed, (_, schema) in FEED_TABLES.items()}
        self.feeds = FeedHistory(spark, f"{self.root}/feeds", schemas, self.buckets)

    def is_applied(self, batch_id: str) -> bool:
        return self.feeds.is_applied(str(batch_id))

    def apply_batch(self, batch_id: str, raw: dict[str, DataFrame]) -> list[int]:
        """Apply one batch of raw rows (feed name -> rows); returns the touched buckets."""
        batch_id = str(batch_id)
        if self.is_applied(batch_id):
            return []
        version = self.feeds.new_version(batch_id)
        present = {feed: df for feed, df in raw.items() if df is not None}
        for feed, rows in present.items():
            self.feeds.append(feed, rows, version)
        orders, touched = self.feeds.touched(present)
        if touched:
            self._rebuild(touched, orders, batch_id, version)
        self.feeds.mark_applied(batch_id, version)
        return touched

    def _rebuild(self, buckets: list[int], orders: DataFrame, batch_id: str, version: str) -> None:
        history = {
            feed: self.feeds.read(feed, buckets, version).join(orders, "order_id", "left_semi")
            for feed in FEED_TABLES
        }
        rebuilt = Reconciliation.from_raw(RawFeeds(**history)).ledger
        # An order in the stored ledger has its order row in the history, so it is always rebuilt when touched.
        self.ledger.replace_keys(self.ledger.with_bucket(rebuilt), buckets, f"ledger-{batch_id}")

    def current(self) -> DataFrame:
        """The stored ledger, without its storage bucket."""
        if not self.ledger.exists():
            raise FileNotFoundError(f"no ledger stored under {self.root}")
        return self.ledger.read().select(*LEDGER_COLUMNS)

    def history(self, feed: str, buckets: list[int] | None = None) -> DataFrame:
        """Raw rows of ``feed`` received by applied batches."""
        return self.feeds.read(feed, buckets)
