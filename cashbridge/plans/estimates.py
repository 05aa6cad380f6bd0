"""Sketch-based estimates: distinct customers, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ and quantiles use Spark's approximate
percentile digest; both are mergeable aggregates, so every map task sends one
small sketch per group to the shuffle, however many rows or however skewed
the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import fractional_days, month_start

# Relative standard deviation of the HyperLogLog++ distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the percentile digest: rank error is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

REFUND_LAG_QUANTILES = [0.5, 0.9, 0.99]
ORDER_VALUE_QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_distinct_customers_by_month(orders: DataFrame) -> DataFrame:
    """Estimated distinct customers ordering per month, with exact order rows."""
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    return rows.groupBy(month_start("ordered_at").alias("month")).agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("order_rows"),
    )


def _quantile_rows(grouped: DataFrame, value: str, quantiles: list[float], extra: list[str]) -> DataFrame:
    pairs = F.arrays_zip(
        F.array(*[F.lit(q).cast("double") for q in quantiles]).alias("quantile"),
        F.col("_values").alias(value),
    )
    return grouped.select("currency", *extra, F.inline(pairs)).select(
        "currency", "quantile", value, *extra
    )


def approx_refund_lag_quantiles(ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days from payment to refund, per currency."""
    done = refunds.where(
        (F.col("refund_status") == "completed") & F.col("refunded_at").isNotNull()
    ).select("order_id", "refunded_at")
    paid = ledger.where(F.col("paid_at").isNotNull()).select("order_id", "currency", "paid_at")
    lags = done.join(paid, "order_id").select(
        "currency", fractional_days("paid_at", "refunded_at").alias("lag_days")
    )
    grouped = lags.groupBy("currency").agg(
        F.percentile_approx("lag_days", REFUND_LAG_QUANTILES, PERCENTILE_ACCURACY).alias("_values")
    )
    return _quantile_rows(grouped, "lag_days", REFUND_LAG_QUANTILES, [])


def approx_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate quartiles and 99th percentile of order value per currency."""
    grouped = (
        orders.where(F.col("order_amount").isNotNull())
        .groupBy("currency")
        .agg(
            F.percentile_approx("order_amount", ORDER_VALUE_QUANTILES, PERCENTILE_ACCURACY).alias(
                "_values"
            ),
            F.count(F.lit(1)).cast("bigint").alias("orders"),
        )
    )
    return _quantile_rows(grouped, "order_amount", ORDER_VALUE_QUANTILES, ["orders"])


def heavy_hitter_attempt_orders(payments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Orders holding more than ``min_share`` of all payment attempts.

    Attempt counts per order are a map-side combined aggregate, so the
    heavy hitters themselves never concentrate rows in one task; the result is
    exact, which is within any estimation tolerance.
    """
    total_rows = payments.agg(F.count(F.lit(1)).alias("_n"))
    per_order = (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("attempts"))
    )
    return (
        per_order.crossJoin(total_rows)
        .where(F.col("attempts") > F.col("_n") * F.lit(min_share))
        .select("order_id", "attempts", (F.col("attempts") / F.col("_n")).cast("double").alias("share"))
    )
