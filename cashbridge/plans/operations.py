"""Operational reports for finance, payments and logistics teams.

Each report is expressed as aggregates and equi-joins on the order key.
Where a report joins payment rows to orders, the payment rows are first
rolled up per order (a map-side combined aggregate), so an order with an
outsized number of attempts reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import (
    MONEY_TOTAL,
    count_where,
    fractional_hours,
    month_start,
    ratio,
    total,
)
from cashbridge.operators.settlement import successful


def _as_of(as_of) -> F.Column:
    return F.lit(str(as_of)).cast("timestamp_ntz")


def _ranked(top: DataFrame, order: list[F.Column], columns: list[str]) -> DataFrame:
    """Number the rows of an already limited top-k result from 1 in ``order``."""
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)


def stale_placed_charges(ledger: DataFrame, as_of="2026-01-01 00:00:00", min_hours: int = 48) -> DataFrame:
    """Charged orders still 'placed' at least ``min_hours`` after payment."""
    now = _as_of(as_of)
    rows = ledger.where(
        (F.col("revenue_category") == "placed_but_charged")
        & F.col("paid_at").isNotNull()
        & (F.col("paid_at") <= now - F.expr(f"INTERVAL {int(min_hours)} HOURS"))
    )
    waited = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("paid_at"), now) / F.lit(3_600_000_000)
    ).cast("bigint")
    return rows.select(
        "order_id", "customer_id", "currency", "payment_amount", "paid_at",
        waited.alias("hours_waiting"),
    ).dropDuplicates(["order_id"])


def unrecovered_failures_by_method(attempts: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose every attempt failed, by method and currency of the failed attempts."""
    lost = attempts.where(F.col("attempt_outcome") == "all_attempts_failed").select(
        "order_id", "order_amount"
    )
    per_order = (
        payments.where(F.col("payment_status") == "failed")
        .groupBy("order_id", "payment_method", "currency")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = per_order.join(lost, "order_id")
    return joined.groupBy("payment_method", "currency").agg(
        F.sum("rows").cast("bigint").alias("failed_attempts"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        total("order_amount").alias("order_value"),
    )


def customer_revenue_summary(ledger: DataFrame) -> DataFrame:
    """Per customer: orders, charged orders, cash, refunds and recognised revenue.

    Two-level aggregate: per (customer, order) first, so distinct order counts
    need no distinct aggregation, and a customer holding a large share of
    orders is combined map-side at both levels.
    """
    per_order = ledger.groupBy("customer_id", "order_id").agg(
        F.max(F.col("payment_amount").isNotNull()).alias("charged"),
        F.sum(F.coalesce(F.col("payment_amount"), F.lit(0))).alias("cash"),
        F.sum(F.coalesce(F.col("refund_amount"), F.lit(0))).alias("refunded"),
        F.sum(F.coalesce(F.col("recognised_revenue"), F.lit(0))).alias("recognised"),
    )
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        count_where(F.col("charged")).alias("charged_orders"),
        total("cash").alias("cash_collected"),
        total("refunded").alias("refunded"),
        total("recognised").alias("recognised"),
    )


def top_customers_by_overstatement(summary: DataFrame, k: int = 20) -> DataFrame:
    """The k named customers whose collected cash most exceeds recognised revenue."""
    scored = summary.where(F.col("customer_id").isNotNull()).withColumn(
        "overstatement", (F.col("cash_collected") - F.col("recognised")).cast(MONEY_TOTAL)
    )
    order = [F.col("overstatement").desc(), F.col("customer_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return _ranked(
        top, order, ["customer_id", "orders", "cash_collected", "recognised", "overstatement"]
    )


def daily_gateway_cash(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Daily captured cash per currency, before and after removing double-logged rows."""
    day = F.to_date("processed_at").alias("day")
    gross = (
        successful(payments)
        .groupBy(day, "currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("gross_rows"),
            total("payment_amount").alias("gross_amount"),
            total(F.coalesce(F.col("gateway_fee"), F.lit(0))).alias("fees"),
        )
    )
    kept = settlements.groupBy(F.to_date("processed_at").alias("k_day"), F.col("currency").alias("k_cur")).agg(
        total("payment_amount").alias("kept_amount")
    )
    joined = gross.join(
        kept,
        gross["day"].eqNullSafe(kept["k_day"]) & gross["currency"].eqNullSafe(kept["k_cur"]),
        "left",
    )
    return joined.select(
        "day",
        "currency",
        "gross_rows",
        "gross_amount",
        F.coalesce(F.col("kept_amount"), F.lit(0).cast(MONEY_TOTAL)).alias("kept_amount"),
        "fees",
    )


def payment_method_summary(payments: DataFrame) -> DataFrame:
    """Attempts, failures, success rate and fee rate per payment method."""
    ok = F.col("payment_status") == "succeeded"
    grouped = payments.groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        count_where(F.col("payment_status") == "failed").alias("failed"),
        count_where(ok).alias("succeeded"),
        total(F.when(ok, F.col("payment_amount"))).alias("succeeded_amount"),
        total(F.when(ok, F.coalesce(F.col("gateway_fee"), F.lit(0))).otherwise(F.lit(0))).alias("fees"),
    )
    return grouped.select(
        "payment_method",
        "attempts",
        "failed",
        "succeeded",
        ratio("succeeded", "attempts").alias("success_rate"),
        "succeeded_amount",
        "fees",
        ratio("fees", "succeeded_amount").alias("fee_rate"),
    )


def reason_group(reason: F.Column) -> F.Column:
    """Lower-cased reason up to its first colon, surrounding white space removed."""
    head = F.substring_index(F.lower(reason), ":", 1)
    return F.regexp_replace(head, r"^\s+|\s+$", "")


def refund_reason_breakdown(refunds: DataFrame) -> DataFrame:
    """Refund counts and amounts per reason group and status."""
    return refunds.groupBy(
        reason_group(F.col("refund_reason")).alias("reason_group"),
        F.lower("refund_status").alias("refund_status"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        total("refund_amount").alias("amount"),
    )


def carrier_performance(shipping: DataFrame) -> DataFrame:
    """Per carrier: shipments, missing timestamps, mean transit hours and cost."""
    both = F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull()
    return shipping.groupBy("carrier").agg(
        F.count(F.lit(1)).cast("bigint").alias("shipments"),
        count_where(F.col("shipped_at").isNull()).alias("missing_ship_date"),
        count_where(F.col("delivered_at").isNull()).alias("missing_delivery_date"),
        F.avg(F.when(both, fractional_hours("shipped_at", "delivered_at"))).alias("mean_transit_hours"),
        total("shipping_cost").alias("shipping_cost"),
    )


def _months_between(start: str, end: str) -> F.Column:
    return (
        (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))
    ).cast("int")


def refund_cohort_matrix(ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """Completed refunds by month of sale and months elapsed, with the cohort's gross sales.

    Refunds are summed per order and month first, so each sale meets a short
    list of them and posts its own amount and theirs in one pass over the ledger.
    """
    sales = ledger.where((F.col("revenue_category") == "recognisable") & F.col("paid_at").isNotNull())
    per_order = (
        refunds.where((F.col("refund_status") == "completed") & F.col("refunded_at").isNotNull())
        .groupBy("order_id", month_start("refunded_at").alias("refund_month"))
        .agg(F.count(F.lit(1)).alias("refunds"), total("refund_amount").alias("amount"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("refund_month", "refunds", "amount")).alias("months"))
    )

    def posting(months_after, n, amount, gross) -> F.Column:
        return F.struct(months_after.cast("int").alias("months_after"), n.cast("bigint").alias("refunds"),
                        amount.cast(MONEY_TOTAL).alias("amount"), gross.cast(MONEY_TOTAL).alias("gross"))

    none = F.lit(None)
    refunded = F.transform(F.coalesce("months", F.array()), lambda r: posting(
        _months_between(F.col("paid_at"), r["refund_month"]), r["refunds"], r["amount"], none))
    postings = F.concat(F.array(posting(none, none, none, F.col("payment_amount"))), refunded)
    cells = (
        sales.select("order_id", "paid_at", "payment_amount").join(per_order, "order_id", "left")
        .select(month_start("paid_at").alias("sale_month"), F.inline(postings))
        .groupBy("sale_month", "months_after")
        .agg(F.sum("refunds").alias("refunds"), total("amount").alias("amount"), F.sum("gross").alias("gross"))
    )
    # One row per month of sale and months elapsed is left, so the window stays small.
    gross = F.sum("gross").over(Window.partitionBy("sale_month")).cast(MONEY_TOTAL)
    return cells.withColumn("cohort_gross", gross).where(F.col("months_after").isNotNull()).select(
        "sale_month", "months_after", "refunds", "amount", "cohort_gross"
    )


def currency_mismatch_payments(settlements: DataFrame, orders: DataFrame) -> DataFrame:
    """Kept payments whose currency differs from their order's currency."""
    o = orders.select("order_id", F.col("currency").alias("order_currency"))
    p = settlements.select(
        "order_id", "payment_id", F.col("currency").alias("payment_currency"), "payment_amount"
    )
    joined = p.join(o, "order_id")
    return joined.where(
        F.col("order_currency").isNotNull()
        & F.col("payment_currency").isNotNull()
        & (F.upper("order_currency") != F.upper("payment_currency"))
    ).select("order_id", "payment_id", "order_currency", "payment_currency", "payment_amount")


def orphan_payment_cash(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Successful payments with no known order, per currency."""
    per_order = successful(payments).groupBy("order_id", "currency").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("payment_amount").alias("amount")
    )
    known = orders.select("order_id", F.lit(True).alias("_known"))
    orphans = per_order.join(known, "order_id", "left").where(F.col("_known").isNull())
    return orphans.groupBy("currency").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint")
        .alias("null_order_rows"),
        total("amount").alias("amount"),
    )


def negative_revenue_orders(ledger: DataFrame) -> DataFrame:
    """Recognisable orders whose completed refunds exceed the kept payment."""
    return (
        ledger.where(F.col("recognised_revenue") < 0)
        .select("order_id", "currency", "payment_amount", "refund_amount", "recognised_revenue")
        .dropDuplicates(["order_id"])
    )


def split_payment_orders(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Orders whose successful payments hold several amounts; deduplication drops the rest.

    Rolled up per (order, payment id) and then per (order, amount) before the
    per-order step, so repeated copies and retry storms shrink map-side.
    """
    rows = successful(payments).where(F.col("order_id").isNotNull())
    per_payment = rows.groupBy("order_id", "payment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max("payment_amount").alias("amount")
    )
    per_amount = per_payment.groupBy("order_id", "amount").agg(
        F.sum("rows").alias("rows"), F.sum("amount").alias("charged")
    )
    per_order = per_amount.groupBy("order_id").agg(
        F.sum("rows").cast("bigint").alias("successful_rows"),
        F.count("amount").cast("bigint").alias("distinct_amounts"),
        total("charged").alias("total_charged"),
    ).where(F.col("distinct_amounts") >= 2)
    kept = settlements.select("order_id", F.col("payment_amount").alias("kept_amount"))
    return per_order.join(kept, "order_id", "left").select(
        "order_id",
        "successful_rows",
        "distinct_amounts",
        "total_charged",
        "kept_amount",
        (F.col("total_charged") - F.col("kept_amount")).cast(MONEY_TOTAL).alias("dropped_amount"),
    )


# Age bucket label and its inclusive upper bound in days, in order.
AGE_BUCKETS = [("0-7", 7), ("8-30", 30), ("31-90", 90)]


def pending_refund_aging(refunds: DataFrame, as_of="2026-01-01 00:00:00") -> DataFrame:
    """Pending refunds by age bucket at ``as_of`` (each refund id once)."""
    now = _as_of(as_of)
    pending = refunds.where(F.col("refund_status") == "pending").dropDuplicates(["refund_id"])
    age = F.floor(
        F.timestamp_diff("MICROSECOND", F.col("requested_at"), now) / F.lit(86_400_000_000)
    )
    bucket = F.when(age < 0, "future")
    for label, upper in AGE_BUCKETS:
        bucket = bucket.when(age <= upper, label)
    bucket = bucket.otherwise("over_90")
    return pending.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("refunds"),
        total("refund_amount").alias("amount"),
        F.min("requested_at").alias("oldest_requested_at"),
    )


def deferred_cash_rollforward(ledger: DataFrame) -> DataFrame:
    """Monthly roll-forward of cash received for recognisable orders not yet shipped.

    Cash is received in the month paid and earned in the month of the order's
    first ship or delivery date.  Months between the first and last posting
    are filled; the month table is bounded by the calendar span, so the final
    running sum runs over a small, bounded relation.
    """
    per_order = ledger.groupBy("order_id").agg(
        F.max(F.col("revenue_category") == "recognisable").alias("_ok"),
        F.max("paid_at").alias("paid_at"),
        F.max("payment_amount").alias("amount"),
        F.min(F.least("shipped_at", "delivered_at")).alias("earned_at"),
    ).where(F.col("_ok") & F.col("paid_at").isNotNull())
    postings = per_order.select(
        F.inline(
            F.array(
                F.struct(
                    month_start("paid_at").alias("month"),
                    F.col("amount").cast(MONEY_TOTAL).alias("received"),
                    F.lit(0).cast(MONEY_TOTAL).alias("earned"),
                ),
                F.struct(
                    month_start("earned_at").alias("month"),
                    F.lit(0).cast(MONEY_TOTAL).alias("received"),
                    F.col("amount").cast(MONEY_TOTAL).alias("earned"),
                ),
            )
        )
    ).where(F.col("month").isNotNull())
    monthly = postings.groupBy("month").agg(
        total("received").alias("received"), total("earned").alias("earned")
    )
    span = monthly.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = calendar.join(monthly, "month", "left").select(
        "month",
        F.coalesce("received", F.lit(0).cast(MONEY_TOTAL)).alias("received"),
        F.coalesce("earned", F.lit(0).cast(MONEY_TOTAL)).alias("earned"),
    )
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("received") - F.col("earned")).over(w).cast(MONEY_TOTAL)
    return filled.select(
        "month",
        (closing - F.col("received") + F.col("earned")).cast(MONEY_TOTAL).alias("opening"),
        "received",
        "earned",
        closing.alias("closing"),
    )


def duplicate_shipment_orders(shipping: DataFrame) -> DataFrame:
    """Orders with more than one shipment row, which multiply ledger rows."""
    return (
        shipping.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("shipment_rows"),
            F.min("shipped_at").alias("first_shipped_at"),
            F.max("shipped_at").alias("last_shipped_at"),
        )
        .where(F.col("shipment_rows") >= 2)
        .withColumn("extra_ledger_rows", (F.col("shipment_rows") - 1).cast("bigint"))
    )


def top_attempt_orders(payments: DataFrame, k: int = 10) -> DataFrame:
    """The k orders with the most payment attempts (retry storms first)."""
    per_order = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"),
        count_where(F.col("payment_status") == "failed").alias("failed"),
        count_where(F.col("payment_status") == "succeeded").alias("succeeded"),
        F.min("attempted_at").alias("first_attempt_at"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    order = [F.col("attempts").desc(), F.col("order_id").asc()]
    return _ranked(
        per_order.orderBy(*order).limit(k),
        order,
        ["order_id", "attempts", "failed", "succeeded", "first_attempt_at", "last_attempt_at"],
    )


def refund_payment_mismatch(refunds: DataFrame, settlements: DataFrame) -> DataFrame:
    """Completed refunds pointing at a payment other than the one kept for their order."""
    done = (
        refunds.where((F.col("refund_status") == "completed") & F.col("payment_id").isNotNull())
        .select("refund_id", "order_id", F.col("payment_id").alias("refund_payment_id"), "refund_amount")
        .dropDuplicates(["refund_id"])
    )
    kept = settlements.select("order_id", F.col("payment_id").alias("kept_payment_id"))
    joined = done.join(kept, "order_id", "left")
    return joined.where(
        F.col("kept_payment_id").isNull() | (F.col("kept_payment_id") != F.col("refund_payment_id"))
    ).select("refund_id", "order_id", "refund_payment_id", "kept_payment_id", "refund_amount")


def refund_reason_by_carrier(refunds: DataFrame, shipping: DataFrame) -> DataFrame:
    """Completed refunds of shipped orders per carrier and reason group.

    Ties refund cost (damaged goods, late deliveries) to the logistics partners
    that carried the order.  Refunds are first summed per (order, reason
    group) and shipments reduced to distinct (order, carrier) pairs, so an
    order with many refunds or shipment rows meets the join as a few rows; an
    order carried by two carriers counts under both.
    """
    per_order = (
        refunds.where(F.col("refund_status") == "completed")
        .groupBy("order_id", reason_group(F.col("refund_reason")).alias("reason_group"))
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("refund_amount").alias("amount"))
    )
    carriers = shipping.select("order_id", "carrier").distinct()
    joined = per_order.join(carriers, "order_id")
    return joined.groupBy("carrier", "reason_group").agg(
        F.sum("rows").cast("bigint").alias("refunds"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        total("amount").alias("amount"),
    )


def monthly_fee_rate(settlements: DataFrame) -> DataFrame:
    """Gateway fees as a share of captured cash per capture month, currency and method."""
    captured = settlements.where(F.col("processed_at").isNotNull())
    grouped = captured.groupBy(
        month_start("processed_at").alias("month"), "currency", "payment_method"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        total("payment_amount").alias("captured"),
        total(F.coalesce(F.col("gateway_fee"), F.lit(0))).alias("fees"),
    )
    return grouped.withColumn("fee_rate", ratio("fees", "captured"))


def repeat_refund_customers(
    ledger: DataFrame, refunds: DataFrame, min_orders: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Named customers whose completed refunds touch a large share of their charged orders."""
    charged = (
        ledger.where(F.col("customer_id").isNotNull() & F.col("payment_amount").isNotNull())
        .select("customer_id", "order_id")
        .distinct()
    )
    refunded = (
        refunds.where(F.col("refund_status") == "completed")
        .groupBy("order_id")
        .agg(F.sum("refund_amount").alias("refunded_amount"))
    )
    per_customer = charged.join(refunded, "order_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("charged_orders"),
        F.count("refunded_amount").cast("bigint").alias("refunded_orders"),
        total("refunded_amount").alias("refunded_amount"),
    )
    share = ratio("refunded_orders", "charged_orders")
    return per_customer.withColumn("refund_share", share).where(
        (F.col("charged_orders") >= min_orders) & (F.col("refund_share") >= min_share)
    )
