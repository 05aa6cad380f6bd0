"""History of each order's ledger verdict and revenue across runs.

Every run contributes a snapshot: per order, its verdicts (an order split over
two shipments can hold two), recognised revenue and ledger row count.  The
history keeps one row per order and period of unchanged state, with
``valid_from`` and ``valid_to`` (NULL while current), as a slowly changing
dimension.  Merging a snapshot is one full outer join by order: unchanged
orders keep their open row, changed orders close it and open a new one,
orders that disappeared are closed.  Closed rows are carried over untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL
from cashbridge.sources.sinks import TableStore

STATE_COLUMNS = ["revenue_category", "recognised_revenue", "ledger_rows"]
HISTORY_COLUMNS = ["order_id", *STATE_COLUMNS, "valid_from", "valid_to", "is_current"]


def order_states(ledger: DataFrame) -> DataFrame:
    """One row per order: its verdicts joined with '+', summed revenue, ledger rows."""
    return ledger.groupBy("order_id").agg(
        F.array_join(F.array_sort(F.collect_set("revenue_category")), "+").alias("revenue_category"),
        F.sum("recognised_revenue").cast(MONEY_TOTAL).alias("recognised_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("ledger_rows"),
    )


def merge_history(history: DataFrame | None, snapshot: DataFrame, as_of: str) -> DataFrame:
    """Fold one snapshot of order states, taken at ``as_of``, into the history."""
    at = F.lit(str(as_of)).cast("timestamp_ntz")
    opened = snapshot.select(
        "order_id", *STATE_COLUMNS,
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    if history is None:
        return opened
    closed = history.where(~F.col("is_current"))
    cur = history.where(F.col("is_current")).alias("c")
    snap = snapshot.alias("s")
    joined = cur.join(snap, F.col("c.order_id") == F.col("s.order_id"), "full_outer")
    same = F.lit(True)
    for c in STATE_COLUMNS:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"s.{c}"))
    in_cur, in_snap = F.col("c.order_id").isNotNull(), F.col("s.order_id").isNotNull()
    kept = joined.where(in_cur & in_snap & same).select("c.*")
    ended = joined.where(in_cur & ~(in_snap & same)).select(
        *[F.col(f"c.{c}") for c in ["order_id", *STATE_COLUMNS, "valid_from"]],
        at.alias("valid_to"),
        F.lit(False).alias("is_current"),
    )
    started = joined.where(in_snap & ~(in_cur & same)).select(
        *[F.col(f"s.{c}") for c in ["order_id", *STATE_COLUMNS]],
        at.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(started).select(*HISTORY_COLUMNS)


class LedgerHistory:
    """A stored history, republished as a whole on each recorded run."""

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root)

    def record(self, ledger: DataFrame, as_of: str) -> DataFrame:
        """Record the ledger as of ``as_of``; recording the same instant again is a no-op."""
        run_id = str(as_of).replace(" ", "T").replace(":", "")
        if run_id in self.store.committed_runs():
            return self.current()
        previous = self.current() if self.store.current_run() is not None else None
        merged = merge_history(previous, order_states(ledger), as_of)
        self.store.publish({"history": merged}, run_id=run_id)
        return self.current()

    def current(self) -> DataFrame:
        return self.store.read("history")
