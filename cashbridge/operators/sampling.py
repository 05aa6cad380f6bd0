"""Seeded stratified sampling without replacement.

Every key gets a pseudo-random rank from a 64-bit hash of (key, seed); the
``k`` lowest ranks of each stratum form a uniform sample without replacement,
and the same seed always selects the same rows.  The per-stratum top-k is a
filtered rank window, which Catalyst plans with a partial group limit before
the shuffle: each task forwards at most ``k`` keys per stratum, so a stratum
holding most of the data does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, stratum: str, key: str, k: int, seed: int) -> DataFrame:
    """Up to ``k`` distinct ``key`` values per ``stratum``, with all their rows."""
    ranked = df.withColumn("_draw", F.xxhash64(F.col(key), F.lit(int(seed))))
    w = Window.partitionBy(stratum).orderBy(F.col("_draw"), F.col(key))
    return ranked.withColumn("_pick", F.dense_rank().over(w)).where(F.col("_pick") <= k).drop(
        "_draw", "_pick"
    )


AUDIT_COLUMNS = [
    "order_id",
    "revenue_category",
    "order_status",
    "currency",
    "payment_amount",
    "refund_amount",
    "recognised_revenue",
]


def audit_sample_orders(ledger: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """Up to ``k`` random orders per revenue verdict, one row each, for manual audit.

    An order whose shipments give it several verdicts stands for the first of
    them by name.
    """
    columns = F.struct("revenue_category", *(c for c in AUDIT_COLUMNS if c not in ("order_id", "revenue_category")))
    orders = ledger.groupBy("order_id").agg(F.min(columns).alias("row")).select("order_id", "row.*")
    return stratified_sample(orders.select(*AUDIT_COLUMNS), "revenue_category", "order_id", k, seed)
