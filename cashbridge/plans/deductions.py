"""What each recognition rule takes off the cash, and where cash leaks away."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, month_start, total
from cashbridge.operators.charged import RULES
from cashbridge.sources.sinks import publish_table, storage_root


def deduction_rule_shares(charged: DataFrame) -> DataFrame:
    """Per order currency and rule: what it deducts as the first rule, as the last one, and in fairness.

    The fair share splits each amount equally among the rules that apply to
    the order.  That is each rule's mean deduction over all rule orders (its
    Shapley value), since the first rule that applies always takes the whole
    amount.  Expects the rows of ``charged_orders``.
    """
    applying = sum(F.col(rule).cast("int") for rule in RULES)
    # A few combinations of rules per currency, whatever the number of orders.
    combined = (
        charged.withColumn("applying", applying).where("applying > 0")
        .groupBy("currency", *RULES, "applying")
        .agg(F.count("*").alias("n"), F.sum("payment_amount").alias("money"))
    )
    rule = F.explode(F.array_compact(F.array(*(F.when(F.col(r), F.lit(r)) for r in RULES))))
    # 6 is a multiple of every possible number of rules, so that the sum stays exact.
    sixths = F.sum(F.col("money") * (6 / F.col("applying")).cast("int"))
    return (
        combined.withColumn("rule", rule).groupBy("currency", "rule")
        .agg(
            F.sum("n").alias("orders"),
            total("money").alias("amount_if_first"),
            total(F.when(F.col("applying") == 1, F.col("money")).otherwise(0)).alias("amount_if_last"),
            F.round(sixths.cast("decimal(34,2)") / 6, 2).cast(MONEY_TOTAL).alias("fair_share"),
        )
    )


COLUMNS = ("payment_method", "month", "customer_id")


def _segments(cells: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """Orders, charged cash and leakage of all segments over ``column_sets``; columns not given are NULL."""
    sets = F.array(*(F.array(*(F.lit(c in chosen) for c in COLUMNS)) for chosen in column_sets))
    whole = F.forall(F.arrays_zip(F.col("given"), F.array(*(F.col(c).isNull() for c in COLUMNS)).alias("missing")),
                     lambda x: ~(x["given"] & x["missing"]))
    return (
        cells.withColumn("given", F.explode(sets)).where(whole)
        .groupBy("currency", "given", *(F.when(F.col("given")[i], F.col(c)).alias(c) for i, c in enumerate(COLUMNS)))
        .agg(F.sum("orders").alias("orders"), total("charged").alias("charged"), total("leakage").alias("leakage"))
    )


def leakage_drivers(charged: DataFrame, refunds_by_order: DataFrame, min_orders: int = 20, top: int = 20) -> DataFrame:
    """The segments of orders in which cash fails to become revenue more than usual.

    A segment is given by one, two or three of payment method, month of
    payment and customer within an order currency.  Its excess is its leakage
    less what the currency's usual rate would lead to.  Returned are the
    ``top`` segments per currency with at least ``min_orders`` orders.

    Most of the cube belongs to customers who can't reach the list.  Segments
    of a customer are built only if the customer has ``min_orders`` orders and
    if the sum of all positive excesses among the customer's finest cells, which no
    segment of theirs exceeds, reaches the excess that ``top`` other segments have.
    """
    spark = charged.sparkSession
    leaking = (
        charged.where("currency IS NOT NULL").join(refunds_by_order.select("order_id", "refund_amount"), "order_id", "left")
        .withColumn("leakage", F.when(F.greatest(*RULES), F.col("payment_amount"))
                    .otherwise(F.coalesce("refund_amount", F.lit(0).cast(MONEY_TOTAL))))
    )
    cells = publish_table(
        leaking.groupBy("currency", "payment_method", month_start("paid_at").alias("month"), "customer_id")
        .agg(F.count("*").alias("orders"), total("payment_amount").alias("charged"), total("leakage").alias("leakage")),
        storage_root(spark, "work", uuid.uuid4().hex), "leakage_cells")
    usual = F.broadcast(cells.groupBy("currency").agg(F.sum("charged").cast("double").alias("all_charged"),
                                                      F.sum("leakage").cast("double").alias("all_leakage")))
    excess = (F.col("leakage").cast("double")
              - F.coalesce(F.try_divide(F.col("charged").cast("double") * F.col("all_leakage"), F.col("all_charged")), F.lit(0.0)))
    with_excess = lambda df: df.join(usual, "currency").withColumn("excess", excess).drop("all_charged", "all_leakage")

    wide = _segments(cells, [("payment_method",), ("month",), ("payment_method", "month")])
    candidates = with_excess(wide).where(F.col("orders") >= min_orders)
    highest = Window.partitionBy("currency").orderBy(F.desc("excess"))
    bar = (candidates.withColumn("place", F.row_number().over(highest)).where(F.col("place") == top)
           .select("currency", F.greatest("excess", F.lit(0.0)).alias("bar")))
    able = (
        with_excess(cells.where("customer_id IS NOT NULL")).groupBy("currency", "customer_id")
        .agg(F.sum("orders").alias("n"), F.sum(F.greatest("excess", F.lit(0.0))).alias("most"), F.sum("charged").alias("money"))
        .join(F.broadcast(bar), "currency", "left")
        # Sums of doubles may differ in their last digits.
        .where((F.col("n") >= min_orders) & (F.col("most") + F.abs("money") * 1e-9 >= F.coalesce("bar", F.lit(0.0))))
        .select("currency", "customer_id")
    )
    narrow = _segments(cells.join(able, ["currency", "customer_id"], "left_semi"),
                       [("customer_id",), ("payment_method", "customer_id"), ("month", "customer_id"), COLUMNS])
    found = candidates.unionByName(with_excess(narrow)).where((F.col("orders") >= min_orders) & (F.col("excess") > 0))
    first = Window.partitionBy("currency").orderBy(
        F.desc("excess"), F.size(F.filter("given", lambda g: g)), *(F.col(c).asc_nulls_last() for c in COLUMNS))
    return (found.withColumn("position", F.row_number().over(first)).where(F.col("position") <= top)
            .select("currency", "position", *COLUMNS, "orders", "charged", "leakage", "excess"))
