"""Payment attempts per order and their outcome.

Counting is a hash aggregate with a map-side partial step, so a retry storm
on one order is reduced to one partial row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTCOMES = [
    "no_payment_attempted",
    "all_attempts_failed",
    "first_time_success",
    "recovered_after_retry",
]


def attempt_counts(payments: DataFrame) -> DataFrame:
    """Per order id: total, failed and successful attempts (every row counts)."""
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_attempts"),
        F.count_if(F.col("payment_status") == "failed").alias("failed_attempts"),
        F.count_if(F.col("payment_status") == "succeeded").alias("successful_attempts"),
    )


def order_attempts(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order with attempt counts and one of four outcomes.

    First match wins: no payment row, no success, no failure, else recovered.
    Time order is ignored and double-logged successes count as attempts.
    """
    counts = attempt_counts(payments).withColumn("_seen", F.lit(True))
    joined = orders.select("order_id", "order_status", "order_amount").join(
        counts, "order_id", "left"
    )
    outcome = (
        F.when(F.col("_seen").isNull(), "no_payment_attempted")
        .when(F.col("successful_attempts") == 0, "all_attempts_failed")
        .when(F.col("failed_attempts") == 0, "first_time_success")
        .otherwise("recovered_after_retry")
    )
    return joined.select(
        "order_id",
        "order_status",
        "order_amount",
        F.coalesce("total_attempts", F.lit(0)).cast("bigint").alias("total_attempts"),
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.coalesce("successful_attempts", F.lit(0)).cast("bigint").alias("successful_attempts"),
        outcome.alias("attempt_outcome"),
    )
