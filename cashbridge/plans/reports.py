"""The reconciliation reports built on the ledger.

Each report is one pass over its inputs: conditional sums are fused into a
single aggregate, and the ten bridge steps are produced by reshaping one
aggregated row with ``inline`` rather than by a union of scans.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, cents, month_start, sum_if
from cashbridge.operators.settlement import successful



class LedgerStep(NamedTuple):
    """A bridge step taken from the ledger: one measure, summed over the verdicts that feed it."""

    step: int
    name: str
    sign: int
    measure: str
    verdicts: tuple[str, ...] | None = None
    other_than: tuple[str, ...] = ()

    def amount(self) -> Column:
        feeds = F.lit(True) if self.verdicts is None else F.col("revenue_category").isin(*self.verdicts)
        if self.other_than:
            feeds = ~F.col("revenue_category").isin(*self.other_than)
        return (self.sign * sum_if(feeds, self.measure)).alias(self.name)


LEDGER_STEPS = (
    LedgerStep(3, "cancelled_but_charged", -1, "paid", ("cancelled_but_charged",)),
    LedgerStep(4, "placed_but_charged", -1, "paid", ("placed_but_charged",)),
    LedgerStep(5, "no_shipping_evidence", -1, "paid", ("charged_not_shipped",)),
    LedgerStep(6, "refunds", -1, "refunded", ("recognisable",)),
    LedgerStep(7, "defensible_revenue", 1, "recognised"),
    LedgerStep(8, "fees_on_revenue", -1, "fees", ("recognisable",)),
    LedgerStep(10, "fees_on_other_cash", -1, "fees", other_than=("recognisable",)),
)

# What each step tells a reader in finance.
BRIDGE_LABELS = {
    1: "Cash the gateway reports as captured",
    2: "Captures logged more than once",
    3: "Cash held for cancelled orders",
    4: "Cash held for orders never confirmed",
    5: "Cash held for goods not known to have left",
    6: "Money given back on completed sales",
    7: "Revenue that stands up to review, all currencies",
    8: "What the gateway kept of that revenue",
    9: "Revenue left once the gateway is paid",
    10: "For information: gateway fees on all other cash",
}


def verdict_summary(ledger: DataFrame, *keys: str) -> DataFrame:
    """Payments, refunds, recognised revenue and fees per verdict (and ``keys``): a few rows that feed every bridge."""
    money = lambda column, name: F.sum(column).cast(MONEY_TOTAL).alias(name)
    return ledger.groupBy(*keys, "revenue_category").agg(
        money("payment_amount", "paid"),
        money("refund_amount", "refunded"),
        money("recognised_revenue", "recognised"),
        money(F.coalesce("gateway_fee", F.lit(0)), "fees"),
    )


def ledger_steps(ledger: DataFrame, *keys: str) -> DataFrame:
    """The signed amount of every step in ``LEDGER_STEPS``, one column each, per ``keys``."""
    return verdict_summary(ledger, *keys).groupBy(*keys).agg(*(step.amount() for step in LEDGER_STEPS))


def captured_cash(payments: DataFrame, settlements: DataFrame, *keys: str) -> DataFrame:
    """What the gateway logged as captured, and what is left with one payment per order, for ``keys`` found in both."""
    sums = (rows.groupBy(*keys).agg(F.sum("payment_amount").cast(MONEY_TOTAL).alias(name))
            for rows, name in ((successful(payments), "gateway_total"), (settlements, "kept_total")))
    logged, kept = sums
    both = logged.join(kept, list(keys)) if keys else logged.crossJoin(kept)
    return both.withColumn("duplicate_webhooks", F.col("kept_total") - F.col("gateway_total"))


def revenue_bridge(ledger: DataFrame, payments: DataFrame, settlements: DataFrame) -> DataFrame:
    """Ten signed steps from the gateway's successful-payment total to net revenue.

    Steps 1-2 read payments (every successful row, unknown orders included) and
    steps 3-10 read the ledger, so a payment with no order unbalances the
    bridge; the balance check exists to catch exactly that.  Without any ledger
    row amounts are NULL, except that fees are 0.
    """
    totals = ledger_steps(ledger)
    amounts = {1: F.col("gateway_total"), 2: F.col("duplicate_webhooks")}
    for step in LEDGER_STEPS:
        amounts[step.step] = F.coalesce(step.name, F.lit(0)) if step.measure == "fees" else F.col(step.name)
    amounts[9] = amounts[7] + amounts[8]
    lines = F.array(*(
        F.struct(F.lit(n).alias("step"), F.lit(label).alias("line_item"), cents(amounts[n]).alias("amount"))
        for n, label in BRIDGE_LABELS.items()))
    return captured_cash(payments, settlements).crossJoin(totals).select(F.inline(lines))


def revenue_bridge_by_currency(
    ledger: DataFrame, payments: DataFrame, settlements: DataFrame
) -> DataFrame:
    """The first seven steps as columns per currency, and by how much gateway cash overstates revenue.

    Cash is grouped by the payment's currency and the ledger by the order's;
    currencies missing from either are left out.
    """
    ledger_columns = [step.name for step in LEDGER_STEPS if step.step <= 7]
    return (
        captured_cash(payments, settlements, "currency").join(ledger_steps(ledger, "currency"), "currency")
        .withColumn("overstatement", F.col("gateway_total") - F.col("defensible_revenue"))
        .select("currency", *(cents(c).alias(c) for c in (
            "gateway_total", "duplicate_webhooks", *ledger_columns, "overstatement")))
        .orderBy(F.col("defensible_revenue").desc(), F.col("currency"))
    )


def month_postings(ledger: DataFrame, refunds: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Signed postings behind the by-month report.

    Each recognisable sale posts its payment to the month it was paid.  Each
    completed refund of that order posts twice: to the month it was booked and
    to the month of the sale.  Refunds are first summed per (order, month
    booked) - a map-side combined aggregate whose size per order is bounded by
    the calendar - and attached to the sales in one join on the order key, so
    the ledger is read once and every posting comes out of that single pass.
    """
    keys = keys or []
    zero = F.lit(0).cast(MONEY_TOTAL)
    sales = ledger.where(F.col("revenue_category") == "recognisable")
    booked = (
        refunds.where(F.col("refund_status") == "completed")
        .groupBy("order_id", month_start("refunded_at").alias("booked_month"))
        .agg(F.sum("refund_amount").cast(MONEY_TOTAL).alias("amount"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("booked_month", "amount")).alias("refund_months"))
    )
    joined = sales.select("order_id", "paid_at", "payment_amount", *keys).join(booked, "order_id", "left")
    sale_month = month_start("paid_at")
    months = F.coalesce(F.col("refund_months"), F.array().cast("array<struct<booked_month:date,amount:decimal(38,2)>>"))

    def posting(month, gross, booked_amount, matched):
        return F.struct(
            month.alias("month"), gross.alias("gross"), booked_amount.alias("booked"), matched.alias("matched")
        )

    postings = F.concat(
        F.array(posting(sale_month, F.col("payment_amount").cast(MONEY_TOTAL), zero, zero)),
        F.transform(months, lambda r: posting(r["booked_month"], zero, r["amount"], zero)),
        F.transform(months, lambda r: posting(sale_month, zero, zero, r["amount"])),
    )
    return joined.select(*keys, F.inline(postings))


def _month_report(postings: DataFrame, keys: list[str]) -> DataFrame:
    sums = postings.groupBy(*keys, "month").agg(
        F.sum("gross").alias("g"),
        F.sum("booked").alias("b"),
        F.sum("matched").alias("m"),
    )
    g, b, m = (F.coalesce(F.col(c), F.lit(0)) for c in ("g", "b", "m"))
    # A NULL month joins nothing in the month-by-month formulation: all zeros.
    def amt(c: Column) -> Column:
        return cents(F.when(F.col("month").isNull(), F.lit(0)).otherwise(c))

    return sums.select(
        *keys,
        "month",
        amt(g).alias("gross_revenue"),
        amt(b).alias("refunds_as_booked"),
        amt(m).alias("refunds_matched_to_sale"),
        amt(g - b).alias("net_as_reported"),
        amt(g - m).alias("net_matched"),
        amt(b - m).alias("distortion"),
    )


def _month_rows(ledger: DataFrame, refunds: DataFrame, keys: list[str]) -> DataFrame:
    # Months are those holding a sale or a booked refund.  A matched posting's
    # month is its sale's month, which the sale itself already posts to.
    return _month_report(month_postings(ledger, refunds, keys), keys)


def revenue_by_month(ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """Sales and refunds by month, as booked and as matched to the month of sale."""
    return _month_rows(ledger, refunds, []).orderBy(F.col("month").asc_nulls_first())


def revenue_by_month_currency(ledger: DataFrame, refunds: DataFrame) -> DataFrame:
    """The by-month report computed separately for each order currency."""
    return _month_rows(ledger, refunds, ["currency"]).orderBy(
        F.col("currency").asc_nulls_first(), F.col("month").asc_nulls_first()
    )


def exact_mean_2dp(numerator: Column, denominator: Column) -> Column:
    """n / d rounded half away from zero to 2 decimals, computed in integers.

    Rounding an averaged double can go the wrong way at a half cent; the
    integer form floor((200 n + d) / (2 d)) / 100 is exact for n, d >= 0.
    """
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    whole, part = n * 200 + d, d * 2
    # Taking the remainder off first leaves a quotient without decimals, which no rounding can lift.
    scaled = F.round((whole - whole % part) / part)
    return F.when(d > 0, (scaled.cast("decimal(38,0)") / F.lit(100)).cast("double"))


def payment_attempts_summary(attempts: DataFrame) -> DataFrame:
    """Per attempt outcome: orders, failed attempts, mean attempts, order value."""
    return (
        attempts.groupBy("attempt_outcome")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("failed_attempts").cast("bigint").alias("failed_attempts"),
            F.sum("total_attempts").alias("_attempts"),
            F.sum("order_amount").alias("_value"),
        )
        .select(
            "attempt_outcome",
            F.col("orders").cast("bigint").alias("orders"),
            "failed_attempts",
            exact_mean_2dp(F.col("_attempts"), F.col("orders")).alias("avg_attempts_per_order"),
            cents(F.col("_value")).alias("order_value"),
        )
        .orderBy(F.col("orders").desc(), F.col("attempt_outcome"))
    )
