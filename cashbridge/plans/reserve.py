"""Refunds still to come on sales already made: the reserve for an accounting close.

A chain-ladder estimate by day: how many refunds each sale brings on its first,
second, third ... day is learned from all sales that were watched for that
long, and a sale of a given age still expects what later days bring.  Intervals
come from repeating the estimate on resampled months of sales (a bootstrap).

Spark reduces orders and refunds to counts per month, currency and day.  What
the estimate itself works on grows with the length of the history and not with
the number of orders.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, month_start, total
from cashbridge.operators.charged import RULES

REPEATS = 400
#: A currency's own frequency counts fully only with many more refunds than this.
CREDIBLE_REFUNDS = 50


def _expected(sales: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Refunds to come per row of ``sales`` (by age in days), from the rates of all later days.

    On the day on which the history ends, half of a day's refunds are still to come.
    """
    to_come = np.append(np.cumsum(later[::-1])[::-1], 0)
    return sales @ ((to_come[:-1] + to_come[1:]) / 2)


def _rates(weights: np.ndarray, seen: np.ndarray, watched: np.ndarray) -> np.ndarray:
    """Refunds per sale and day after the sale, with the months of sale weighted."""
    return (weights @ seen) / np.maximum(weights @ watched, 1e-9)


def _estimate(sales: np.ndarray, seen: np.ndarray, known: np.ndarray, currency: np.ndarray,
              seed: int = 5) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected refunds per row and the bounds that should hold the real number nine times in ten.

    ``sales`` counts a row's orders by age, ``seen`` its refunds by days after
    the sale, ``known`` all its refunds so far.
    """
    watched = np.cumsum(sales[:, ::-1], axis=1)[:, ::-1] - sales
    rng = np.random.default_rng(seed)

    def once(weights: np.ndarray) -> np.ndarray:
        rates = _rates(weights, seen, watched)
        # Days passed since a sale have brought what all days would, less what later days bring.
        passed = sales.sum(axis=1) * rates.sum() - _expected(sales, rates)
        own = np.array([(known[currency == c] @ weights[currency == c] + CREDIBLE_REFUNDS)
                        / (passed[currency == c] @ weights[currency == c] + CREDIBLE_REFUNDS) for c in range(currency.max() + 1)])
        return _expected(sales, rates) * own[currency]

    drawn = [rng.poisson(once(rng.poisson(1.0, len(sales)).astype(float))) for _ in range(REPEATS)]
    low, high = np.quantile(drawn, (0.05, 0.95), axis=0)
    return once(np.ones(len(sales))), low, high


def refund_reserve(charged: DataFrame, refunds: DataFrame, as_of: str) -> DataFrame:
    """Per month of payment and order currency: refunds known at ``as_of`` and those to expect after it.

    Only sales paid and refunds made before ``as_of`` are used.  Sales are
    charged orders that no recognition rule excludes; refunds are completed
    ones with a date, matched by order, each counted once.
    """
    close = F.lit(as_of).cast("timestamp_ntz")
    days = lambda start, end: F.floor(F.timestamp_diff("SECOND", start, end) / 86_400).cast("int")
    sold = (
        charged.where(~F.greatest(*RULES) & (F.col("paid_at") < close))
        .select("order_id", month_start("paid_at").alias("month"), "currency", "paid_at", "payment_amount",
                days(F.col("paid_at"), close).alias("age"))
    )
    made = (
        refunds.where((F.col("refund_status") == "completed") & (F.col("refunded_at") < close))
        .dropDuplicates(["refund_id"]).select("order_id", "refunded_at", "refund_amount")
    )
    by_age = sold.groupBy("month", "currency", "age").agg(F.count("*").alias("n"), total("payment_amount").alias("money")).collect()
    after = F.greatest(F.lit(0), days(F.col("paid_at"), F.col("refunded_at")))
    # A sale's last day is not over yet and tells nothing about a whole day.
    by_day = (made.join(sold, "order_id").withColumn("day", after)
              .groupBy("month", "currency", "day", (F.col("day") < F.col("age")).alias("whole"))
              .agg(F.count("*").alias("n"), total("refund_amount").alias("money")).collect())

    groups = sorted({(r.month, r.currency) for r in by_age}, key=lambda g: (g[0], g[1] is not None, g[1] or ""))
    place = {g: i for i, g in enumerate(groups)}
    currencies = sorted({c or "" for _, c in groups})
    currency = np.array([currencies.index(c or "") for _, c in groups], int)
    sales = np.zeros((len(groups), max((r.age for r in by_age), default=0) + 1))
    seen, known, repaid = np.zeros_like(sales), np.zeros(len(groups)), [0] * len(groups)
    gross = [0] * len(groups)
    for r in by_age:
        sales[place[r.month, r.currency], r.age] += r.n
        gross[place[r.month, r.currency]] += r.money
    for r in by_day:
        i = place[r.month, r.currency]
        known[i] += r.n
        repaid[i] += r.money
        if r.whole:
            seen[i, r.day] += r.n
    rows = []
    if groups:
        expected, low, high = _estimate(sales, seen, known, currency)
        money = np.array(list(map(float, repaid)))
        # A currency with few refunds takes its mean amount partly from the others.
        usual = money.sum() / max(known.sum(), 1)
        for i, (month, code) in enumerate(groups):
            own = currency == currency[i]
            mean = (money[own].sum() + CREDIBLE_REFUNDS * usual) / (known[own].sum() + CREDIBLE_REFUNDS)
            rows.append((month, code, int(sales[i].sum()), gross[i], int(known[i]), repaid[i] or None,
                         float(expected[i]), float(expected[i] * mean), float(low[i]), float(high[i])))
    found = charged.sparkSession.createDataFrame(
        rows, "month date, currency string, sales bigint, gross decimal(38,2), known_refunds bigint, known_amount decimal(38,2), "
              "expected_refunds double, expected_amount double, low double, high double")
    return found.withColumn("known_amount", F.coalesce("known_amount", F.lit(0).cast(MONEY_TOTAL)))
