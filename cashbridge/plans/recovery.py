"""How long orders stay unpaid after a failed payment, and the paths orders take to cash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, total
from cashbridge.operators.running import running_totals

HOURS = (0.25, 1.0, 6.0, 24.0, 168.0, 720.0)
HOUR = 3_600_000_000


def recovery_time_curve(payments: DataFrame, as_of: str, hours: tuple[float, ...] = HOURS) -> DataFrame:
    """Per method of the first failed attempt: the share of orders still unpaid after so many hours.

    Orders that are still open at ``as_of`` count for as long as they were
    watched (Kaplan-Meier estimate), so recent failures don't look like lost
    orders.  Orders paid before or at their first failure are left out.
    """
    as_of = F.lit(as_of).cast("timestamp_ntz")
    failed, succeeded = F.col("payment_status") == "failed", F.col("payment_status") == "succeeded"
    spells = (
        payments.where(F.col("order_id").isNotNull() & (F.col("attempted_at") < as_of) & (failed | succeeded))
        .groupBy("order_id")
        .agg(F.min(F.when(failed, F.struct("attempted_at", "payment_id", "payment_method"))).alias("first"),
             F.min(F.when(succeeded, F.col("attempted_at"))).alias("paid_at"))
        .where("first IS NOT NULL AND (paid_at IS NULL OR first.attempted_at < paid_at)")
        .select(F.col("first.payment_method").alias("payment_method"), F.col("paid_at").isNotNull().cast("long").alias("paid"),
                F.timestamp_diff("MICROSECOND", F.col("first.attempted_at"), F.coalesce("paid_at", as_of)).alias("watched"))
    )
    times = spells.groupBy("payment_method", "watched").agg(F.count("*").alias("leaving"), F.sum("paid").alias("paid"))
    # From the longest time down, all orders counted so far were paid or watched for at least as long.
    day = -F.floor(F.col("watched") / (24 * HOUR))
    at_risk = running_totals(times, ["payment_method"], day, [F.desc("watched")], "leaving", "at_risk")
    # log1p(-1) is NULL in Spark: once nobody is left, nobody stays unpaid.
    stay = F.when(F.col("paid") == F.col("at_risk"), F.lit(float("-inf"))).otherwise(F.log1p(-F.col("paid") / F.col("at_risk")))
    within = lambda h: F.col("watched") <= int(h * HOUR)
    points = at_risk.groupBy("payment_method").agg(F.sum("leaving").alias("orders"), F.array(*(
        F.struct(F.lit(h).alias("hours"), F.coalesce(F.sum(F.when(within(h), F.col("paid"))), F.lit(0)).alias("paid"),
                 F.exp(F.coalesce(F.sum(F.when(within(h) & (F.col("paid") > 0), stay)), F.lit(0.0))).alias("still_unpaid"))
        for h in hours)).alias("points"))
    return points.select("payment_method", "orders", F.inline("points")).select(
        "payment_method", "hours", "orders", "paid", "still_unpaid")


STEPS = ("ordered", "failed", "paid", "shipped", "delivered", "disputed", "refunded")


def order_paths(orders: DataFrame, payments: DataFrame, refunds: DataFrame, shipping: DataFrame, disputes: DataFrame,
                settlements: DataFrame) -> DataFrame:
    """The steps from order to cash in the order in which they really happened, and how many orders took them.

    Each step counts at its earliest time; one without a time is left out.
    Corrupt times count as they stand, since they show steps out of order.
    """
    captured = payments.where("payment_status = 'succeeded' AND order_id IS NOT NULL")
    events = [
        payments.where("payment_status = 'failed'").select("order_id", F.lit(1), "attempted_at"),
        captured.select("order_id", F.lit(2), "processed_at"),
        shipping.select("order_id", F.lit(3), "shipped_at"),
        shipping.select("order_id", F.lit(4), "delivered_at"),
        disputes.groupBy("payment_id").agg(F.min("occurred_at").alias("at"))
        .join(captured.select("payment_id", "order_id"), "payment_id").select("order_id", F.lit(5), "at"),
        refunds.where("refund_status = 'completed'").select("order_id", F.lit(6), "refunded_at"),
    ]
    steps = events[0]
    for more in events[1:]:
        steps = steps.union(more)
    # One shuffle for all steps; repeated rows change no minimum.
    firsts = steps.toDF("order_id", "step", "at").where("order_id IS NOT NULL").groupBy("order_id").agg(
        *(F.min(F.when(F.col("step") == i, F.col("at"))).alias(name) for i, name in enumerate(STEPS) if i))
    kept = settlements.select("order_id", "payment_amount")
    timed = F.array(*(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("at"), F.lit(i).alias("step"), F.lit(name).alias("name")))
                      for i, name in enumerate(STEPS)))
    path = F.array_join(F.transform(F.array_sort(F.array_compact(timed)), lambda s: s["name"]), " > ")
    no_money = F.lit(0).cast(MONEY_TOTAL)
    return (
        orders.withColumnRenamed("ordered_at", "ordered").join(firsts, "order_id", "left").join(kept, "order_id", "left")
        .groupBy("order_status", path.alias("path"))
        .agg(F.count("*").alias("orders"), F.coalesce(total("order_amount"), no_money).alias("order_value"),
             F.coalesce(total("payment_amount"), no_money).alias("charged"))
    )
