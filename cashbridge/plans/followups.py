"""Work lists and comparisons that follow a close: money owed, lost demand, restated verdicts, rate conventions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, month_start
from cashbridge.operators.fx import to_usd, with_rate
from cashbridge.operators.ledger import RecognitionPolicy, classify_revenue, either_date_policy, order_facts
from cashbridge.operators.settlement import refunds_per_order, settle_payments


def _sum_or_zero(amount) -> F.Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def refunds_due(orders: DataFrame, settlements: DataFrame, refunds: DataFrame) -> DataFrame:
    """Charged orders that were cancelled or never confirmed, and what their customers are still owed."""
    status = F.col("refund_status")
    per_order = (
        refunds.where(status.isin("completed", "pending")).dropDuplicates(["refund_id"]).groupBy("order_id").agg(
            _sum_or_zero(F.when(status == "completed", F.col("refund_amount"))).alias("returned"),
            _sum_or_zero(F.when(status == "pending", F.col("refund_amount"))).alias("in_progress"),
        )
    )
    paid = settlements.select(
        "order_id", "payment_id", "currency", F.col("processed_at").alias("paid_at"),
        F.col("payment_amount").alias("charged"),
    )
    none = F.lit(0).cast(MONEY_TOTAL)
    return (
        orders.where(F.col("order_status").isin("cancelled", "placed"))
        .select("order_id", "customer_id", "order_status")
        .join(paid, "order_id").join(per_order, "order_id", "left")
        .withColumn("returned", F.coalesce("returned", none))
        .withColumn("in_progress", F.coalesce("in_progress", none))
        .withColumn("owed", (F.col("charged") - F.col("returned") - F.col("in_progress")).cast(MONEY_TOTAL))
        .where(F.col("owed") > 0)
        .select("order_id", "customer_id", "order_status", "payment_id", "currency", "paid_at",
                "charged", "returned", "in_progress", "owed")
    )


def failed_order_reorders(orders: DataFrame, attempts: DataFrame, settlements: DataFrame) -> DataFrame:
    """For every order that no attempt paid, the same customer's next paid order.

    The next order is looked for within the day first and then among the first
    paid orders of later days, so that no task holds all orders of a customer
    with very many of them.
    """
    failed_ids = attempts.where(F.col("attempt_outcome") == "all_attempts_failed").select("order_id")
    columns = ["order_id", "customer_id", "currency", "order_amount", "ordered_at"]
    failed = orders.select(*columns).join(failed_ids.distinct(), "order_id", "left_semi")
    paid = orders.select(*columns).join(settlements.select("order_id"), "order_id", "left_semi")
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ordered_at"))
    both = (
        failed.withColumn("is_paid", F.lit(False)).unionByName(paid.withColumn("is_paid", F.lit(True)))
        .where(F.col("customer_id").isNotNull())
        .withColumn("day", F.to_date("ordered_at"))
        .withColumn("micros", micros)
        .withColumn("sale", F.when(F.col("is_paid"), F.struct("ordered_at", "order_id", "order_amount")))
    )
    # Latest first, so that "all before" are the strictly later ones and one pass keeps their minimum.
    later_that_day = (
        Window.partitionBy("customer_id", "day").orderBy(F.desc("micros")).rangeBetween(Window.unboundedPreceding, -1)
    )
    later_days = Window.partitionBy("customer_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        both.groupBy("customer_id", "day").agg(F.min("sale").alias("first_sale"))
        .select("customer_id", "day", F.min("first_sale").over(later_days).alias("later_sale"))
    )
    named = (
        both.withColumn("same_day_sale", F.min("sale").over(later_that_day)).where(~F.col("is_paid"))
        .join(days, ["customer_id", "day"])
        .select(*columns, F.coalesce("same_day_sale", "later_sale").alias("next"))
    )
    guests = failed.where(F.col("customer_id").isNull()).withColumn("next", F.lit(None).cast(named.schema["next"].dataType))
    return named.unionByName(guests).select(
        *columns,
        F.col("next.order_id").alias("next_order_id"),
        F.col("next.order_amount").alias("next_order_amount"),
        F.col("next.ordered_at").alias("next_ordered_at"),
        F.timestamp_diff("HOUR", F.col("ordered_at"), F.col("next.ordered_at")).cast("bigint").alias("hours_between"),
    )


def fx_convention_comparison(ledger: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Recognised revenue in US dollars at the payment date's rate and at the month end's."""
    rows = ledger.where((F.col("revenue_category") == "recognisable") & F.col("paid_at").isNotNull()).select(
        "currency", "recognised_revenue", "paid_at"
    )
    rated = with_rate(rows, fx_rates, "currency", F.to_date("paid_at"), "paid_")
    rated = with_rate(rated, fx_rates, "currency", F.last_day(F.to_date("paid_at")), "end_")
    paid_rate, end_rate = F.col("paid_usd_per_unit"), F.col("end_usd_per_unit")
    known = paid_rate.isNotNull() & end_rate.isNotNull()
    revenue = F.col("recognised_revenue")
    return (
        rated.groupBy(month_start("paid_at").alias("month"), "currency").agg(
            _sum_or_zero(F.when(known, revenue)).alias("recognised_revenue"),
            _sum_or_zero(F.when(known, to_usd(revenue, paid_rate))).alias("usd_payment_date"),
            _sum_or_zero(F.when(known, to_usd(revenue, end_rate))).alias("usd_month_end"),
            F.count_if(~known).cast("bigint").alias("unconverted_rows"),
        )
        .select("month", "currency", "recognised_revenue", "usd_payment_date", "usd_month_end",
                (F.col("usd_month_end") - F.col("usd_payment_date")).cast(MONEY_TOTAL).alias("difference"),
                "unconverted_rows")
    )


def close_restatement(
    orders: DataFrame,
    payments: DataFrame,
    refunds: DataFrame,
    shipping: DataFrame,
    as_of: dt.datetime | str,
    policy: RecognitionPolicy | None = None,
) -> DataFrame:
    """Verdicts and revenue of earlier orders as known at ``as_of``, against today's.

    Orders keep no history, so both sides use their present status.  Every
    ledger row carries both sides through the same joins, which pairs each
    shipment with itself.
    """
    policy = policy or either_date_policy()
    close = F.lit(str(as_of)).cast("timestamp_ntz")

    def known(*times: str) -> F.Column:
        condition = F.lit(True)
        for time in times:
            condition = condition & (F.col(time).isNull() | (F.col(time) < close))
        return condition

    now = order_facts(orders.where(F.col("ordered_at") < close), settle_payments(payments), refunds_per_order(refunds), shipping)
    now = classify_revenue(now, policy).select(
        "order_id", "order_status", "currency", "shipped_at", "delivered_at",
        F.col("revenue_category").alias("current_category"), F.col("recognised_revenue").alias("current_revenue"),
    )
    paid = settle_payments(payments.where(known("attempted_at", "processed_at"))).select("order_id", "payment_amount")
    returned = refunds_per_order(refunds.where(known("requested_at", "refunded_at"))).select("order_id", "refund_amount")
    then = (
        now.join(paid, "order_id", "left").join(returned, "order_id", "left")
        .withColumn("refund_amount", F.coalesce("refund_amount", F.lit(0).cast(MONEY_TOTAL)))
        .withColumn("shipped_at", F.when(F.col("shipped_at") < close, F.col("shipped_at")))
        .withColumn("delivered_at", F.when(F.col("delivered_at") < close, F.col("delivered_at")))
    )
    return (
        classify_revenue(then, policy)
        .groupBy("currency", F.col("revenue_category").alias("closed_category"), "current_category")
        .agg(
            F.count(F.lit(1)).alias("ledger_rows"),
            _sum_or_zero("recognised_revenue").alias("recognised_at_close"),
            _sum_or_zero("current_revenue").alias("recognised_now"),
        )
        .withColumn("restated", (F.col("recognised_now") - F.col("recognised_at_close")).cast(MONEY_TOTAL))
    )
