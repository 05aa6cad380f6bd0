"""Diagnostic queries that explain where the gap between cash and revenue comes from.

Every query is one or two aggregates over the staged feeds or the ledger.
Grouping keys here have few values (statuses, verdicts, currencies), so each
aggregate is a hash aggregate whose map-side partial step leaves only a
handful of rows to shuffle, however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import (
    MONEY_TOTAL,
    cents,
    count_where,
    hour_boundaries,
    ratio,
    total,
)
from cashbridge.operators.ledger import (
    RecognitionPolicy,
    either_date_policy,
    ship_date_required_policy,
)
from cashbridge.operators.settlement import successful
from cashbridge.sources.feeds import RawFeeds

# Feed -> its timestamp columns, in declared order.
FEED_TIMESTAMPS = {
    "orders": ["created_at", "updated_at"],
    "payments": ["attempted_at", "processed_at"],
    "refunds": ["requested_at", "processed_at"],
    "shipping": ["shipped_at", "delivered_at"],
}


def feed_row_counts(raw: RawFeeds) -> DataFrame:
    """One labelled row count per raw feed, repeated rows included."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(feed).alias("feed"), "row_count"
        )
        for feed, df in raw.as_dict().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def timestamp_years(raw: RawFeeds) -> DataFrame:
    """Rows per calendar year of every feed timestamp; NULL stamps form a NULL year.

    Each feed is scanned once: its two timestamp columns are turned into two
    (column, year) rows by ``inline`` before one aggregate.
    """
    parts = []
    for feed, columns in FEED_TIMESTAMPS.items():
        df = raw.as_dict()[feed]
        pairs = F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.year(c).alias("year"))
                    for c in columns
                ]
            )
        )
        parts.append(
            df.select(pairs)
            .groupBy("column_name", "year")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(feed).alias("feed"), "column_name", "year", "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def order_status_breakdown(orders: DataFrame) -> DataFrame:
    """Orders, order value and share of all value per staged status."""
    grouped = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        total("order_amount").alias("order_value"),
    )
    overall = grouped.agg(F.sum("order_value").alias("_all"))
    return (
        grouped.crossJoin(overall)
        .select(
            "order_status",
            "orders",
            "order_value",
            ratio(F.col("order_value"), F.col("_all")).alias("value_share"),
        )
        .orderBy(F.col("order_value").desc_nulls_last(), F.col("order_status"))
    )


def duplicate_payment_summary(payments: DataFrame) -> DataFrame:
    """Orders double-logged, surplus rows and the revenue they overstate.

    An order with n successful rows totalling T overstates T (n - 1) / n.  The
    sum is exact: orders are grouped by n, each group's total is taken in whole
    cents C, and (n - 1) C / n is split into an integer quotient and a
    remainder; only the few remainders (one per distinct n) are divided, at 18
    decimal places, before the total is rounded half away from zero to cents.
    """
    per_order = (
        successful(payments)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("t"))
        .where(F.col("n") > 1)
    )
    per_n = per_order.groupBy("n").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.sum("t") * 100).cast("decimal(38,0)").alias("cents"),
    )
    numerator = F.col("cents") * (F.col("n") - 1).cast("decimal(20,0)")
    n = F.col("n").cast("decimal(20,0)")
    parts = per_n.select(
        "n",
        "orders",
        F.round((numerator - numerator % n) / n).cast("decimal(38,0)").alias("whole"),
        F.pmod(numerator, n).cast("decimal(20,0)").alias("rest"),
    )
    fraction = (F.col("rest").cast("decimal(38,18)") / n).cast("decimal(38,18)")
    return parts.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders_double_logged"),
        F.coalesce(F.sum(F.col("orders") * (F.col("n") - 1)), F.lit(0))
        .cast("bigint")
        .alias("duplicate_rows"),
        F.sum("whole").alias("_whole"),
        F.sum(fraction).alias("_fraction"),
    ).select(
        "orders_double_logged",
        "duplicate_rows",
        ((F.col("_whole") + F.round(F.col("_fraction"), 0)) / 100).cast(MONEY_TOTAL).alias("overstated_revenue"),
    )


def dedup_counts(payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Successful payment rows before and after removing double-logged rows."""
    before = successful(payments).agg(F.count(F.lit(1)).cast("bigint").alias("before_dedup"))
    after = settlements.agg(F.count(F.lit(1)).cast("bigint").alias("after_dedup"))
    return before.crossJoin(after)


def cash_by_status(orders: DataFrame, settlements: DataFrame) -> DataFrame:
    """Orders charged and cash collected per status, from kept payments of known orders."""
    joined = orders.select("order_id", "order_status").join(
        settlements.select("order_id", "payment_amount"), "order_id"
    )
    return joined.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders_charged"),
        total("payment_amount").alias("cash_collected"),
    )


def cash_still_held(orders: DataFrame, settlements: DataFrame, refunds_by_order: DataFrame) -> DataFrame:
    """Per status of charged orders: charged, refunded and still held."""
    joined = (
        orders.select("order_id", "order_status")
        .join(settlements.select("order_id", "payment_amount"), "order_id")
        .join(refunds_by_order.select("order_id", "refund_amount"), "order_id", "left")
    )
    refunded = F.coalesce(F.col("refund_amount"), F.lit(0))
    grouped = joined.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        total("payment_amount").alias("_charged"),
        total(refunded).alias("_refunded"),
    )
    return grouped.select(
        "order_status",
        "orders",
        cents("_charged").alias("charged"),
        cents("_refunded").alias("refunded"),
        cents(F.col("_charged") - F.col("_refunded")).alias("still_held"),
    )


def grain_check(df: DataFrame, relation: str, key: str) -> DataFrame:
    """Row count against distinct non-NULL keys for one relation."""
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct(key).cast("bigint").alias("distinct_keys"),
    ).select(
        F.lit(relation).alias("relation"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") > F.col("distinct_keys")).alias("fans_out"),
    )


def ledger_grain_check(relations: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Grain of each (relation, key, frame), showing where a join fans out."""
    parts = [grain_check(df, name, key) for name, key, df in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shipping_evidence(orders: DataFrame, settlements: DataFrame, shipping: DataFrame) -> DataFrame:
    """Per status of charged orders: shipment rows, ship dates, delivery dates, unshipped cash.

    Counted as if each paid order were repeated once per shipment row (once if
    it has none), without materialising that fan-out: shipments are first
    counted per order (a map-side combined aggregate, so an order with very
    many shipment rows arrives as one row) and the paid orders are weighted
    by those counts.
    """
    per_order = shipping.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("shipped_at").alias("n_shipped"),
        F.count("delivered_at").alias("n_delivered"),
    )
    joined = (
        orders.select("order_id", "order_status")
        .join(settlements.select("order_id", "payment_amount"), "order_id")
        .join(per_order, "order_id", "left")
    )
    rows = F.coalesce(F.col("n_rows"), F.lit(0))
    undated = F.when(rows == 0, F.lit(1)).otherwise(rows - F.col("n_shipped"))
    return joined.groupBy("order_status").agg(
        F.sum(F.greatest(rows, F.lit(1))).cast("bigint").alias("paid_orders"),
        F.sum(rows).cast("bigint").alias("has_shipment_row"),
        F.sum(F.coalesce(F.col("n_shipped"), F.lit(0))).cast("bigint").alias("has_ship_date"),
        F.sum(F.coalesce(F.col("n_delivered"), F.lit(0))).cast("bigint").alias("has_delivery_date"),
        cents(
            F.coalesce(
                F.sum(F.when(undated > 0, F.col("payment_amount") * undated.cast("decimal(20,0)"))),
                F.lit(0),
            )
        ).alias("cash_never_shipped"),
    )


def _category_sums(df: DataFrame, keys: list[str], recognised: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        total(F.coalesce(F.col("payment_amount"), F.lit(0))).alias("cash_collected"),
        total("refund_amount").alias("refunded"),
        total(recognised).alias("recognised"),
    )


def revenue_category_summary(ledger: DataFrame) -> DataFrame:
    """Per verdict: orders, cash collected, refunds and recognised revenue."""
    return _category_sums(ledger, ["revenue_category"], "recognised_revenue")


def compare_policies(
    facts: DataFrame,
    before: RecognitionPolicy | None = None,
    after: RecognitionPolicy | None = None,
) -> DataFrame:
    """The category summary under two policies, from one pass over the facts.

    Each fact row is classified under both policies and unpivoted into two
    rows, so a single aggregate produces both summaries.
    """
    before = before or either_date_policy()
    after = after or ship_date_required_policy()

    def recognised(verdict):
        return F.when(
            verdict == "recognisable", F.col("payment_amount") - F.col("refund_amount")
        ).otherwise(F.lit(0)).cast(MONEY_TOTAL)

    both = facts.select(
        "payment_amount",
        "refund_amount",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(p.name).alias("policy"),
                        p.verdict().alias("revenue_category"),
                        recognised(p.verdict()).alias("policy_recognised"),
                    )
                    for p in (before, after)
                ]
            )
        ),
    )
    return _category_sums(both, ["policy", "revenue_category"], "policy_recognised")


def recognised_by_currency(ledger: DataFrame) -> DataFrame:
    """Orders and revenue per currency among rows with positive recognised revenue."""
    return (
        ledger.where(F.col("recognised_revenue") > 0)
        .groupBy("currency")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("orders"),
            total("recognised_revenue").alias("recognised_revenue"),
        )
    )


def order_timestamp_check(orders: DataFrame) -> DataFrame:
    """Orders whose status changed strictly before they were created (warning only)."""
    return orders.where(F.col("status_updated_at") < F.col("ordered_at")).select(
        "order_id",
        "order_status",
        "ordered_at",
        "status_updated_at",
        hour_boundaries("ordered_at", "status_updated_at").alias("hours_difference"),
    )


def worst_clock_skew(orders: DataFrame, k: int = 20) -> DataFrame:
    """The k orders whose status update most precedes their creation.

    ``orderBy().limit(k)`` is planned as a top-k that keeps k rows per task,
    and the final rank is taken over those k rows only.
    """
    top = order_timestamp_check(orders).orderBy(
        F.col("hours_difference").asc(), F.col("order_id").asc()
    ).limit(k)
    w = Window.orderBy(F.col("hours_difference").asc(), F.col("order_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "order_id",
        "order_status",
        "ordered_at",
        "status_updated_at",
        "hours_difference",
    )


def data_defect_summary(orders: DataFrame, settlements: DataFrame, shipping: DataFrame) -> DataFrame:
    """Counts of the feed defects that distort revenue."""
    undated = shipping.agg(
        count_where(F.col("delivered_at").isNotNull() & F.col("shipped_at").isNull()).alias(
            "delivered_without_ship_date"
        )
    )
    paid = settlements.select("order_id", F.lit(True).alias("_paid"))
    shipped = shipping.select("order_id").distinct().withColumn("_shipped", F.lit(True))
    flagged = (
        orders.select("order_id", "order_status", "ordered_at", "status_updated_at")
        .join(paid, "order_id", "left")
        .join(shipped, "order_id", "left")
    )
    counts = flagged.agg(
        count_where(F.col("status_updated_at") < F.col("ordered_at")).alias("updated_before_created"),
        count_where(
            (F.col("order_status") == "cancelled")
            & F.col("_paid").isNotNull()
            & F.col("_shipped").isNull()
        ).alias("cancelled_charged_no_shipment"),
        count_where(F.col("_paid").isNull()).alias("never_charged"),
    )
    return undated.crossJoin(counts).select(
        "delivered_without_ship_date",
        "updated_before_created",
        "cancelled_charged_no_shipment",
        "never_charged",
    )
