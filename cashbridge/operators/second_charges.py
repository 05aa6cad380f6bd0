"""Real second charges told from double-logged payments by record linkage.

An order's further successful payments are compared with the payment kept for
it: how far apart they were attempted, and whether amount, method and currency
agree.  Nobody has labelled them, so the weights of these comparisons are
learned by expectation maximisation: both kinds are assumed to differ in how
often each outcome occurs, starting from what is known beforehand (double logs
come soon and repeat the amount).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashbridge.operators.settlement import settle_payments, successful

#: What is expected of double logs and of second charges: the mean and deviation of the
#: doublings of the gap in seconds (minutes against weeks), and the share of rows in which
#: amount, method and currency differ.  It counts like ``EXPECTED_ROWS`` rows seen before.
GAP = np.array([[8.0, 21.0], [4.0, 1.5]])
DIFFER = np.array([[0.05, 0.5], [0.3, 0.3], [0.05, 0.05]])
EXPECTED_ROWS = 5.0


def _compared(payments: DataFrame) -> DataFrame:
    """Every successful payment that is not kept, with the kept one's id and the outcomes of all comparisons."""
    captured = successful(payments).where("order_id IS NOT NULL")
    kept = settle_payments(captured).select(
        "order_id", F.col("payment_id").alias("kept_payment_id"), F.col("payment_amount").alias("kept_amount"),
        F.col("currency").alias("kept_currency"), F.col("payment_method").alias("kept_method"),
        F.col("attempted_at").alias("kept_at"))
    seconds = F.abs(F.timestamp_diff("SECOND", F.col("kept_at"), F.col("attempted_at")))
    differs = lambda a, b: (~F.col(a).eqNullSafe(F.col(b))).cast("int")
    return (
        captured.join(kept, "order_id").where("payment_id <> kept_payment_id")
        .dropDuplicates(["payment_id"])
        .select("payment_id", "order_id", "payment_amount", "currency", "kept_payment_id",
                F.floor(F.log2(seconds + 1)).cast("int").alias("doublings"),
                differs("payment_amount", "kept_amount").alias("amount_differs"),
                differs("payment_method", "kept_method").alias("method_differs"),
                differs("currency", "kept_currency").alias("currency_differs"))
    )


def _learn(gaps: np.ndarray, differ: np.ndarray, weights: np.ndarray, steps: int = 100) -> np.ndarray:
    """The chance of a second charge for each combination of outcomes, seen ``weights`` times."""
    (mean, deviation), shares, kinds = GAP, DIFFER, np.array([0.5, 0.5])
    for _ in range(steps):
        fit = -((gaps[:, None] - mean) / deviation) ** 2 / 2 - np.log(deviation) + np.log(kinds)
        fit += differ @ np.log(shares) + (1 - differ) @ np.log(1 - shares)
        chance = np.exp(fit - fit.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        seen = chance * weights[:, None]
        rows = seen.sum(axis=0) + EXPECTED_ROWS
        kinds = rows / rows.sum()
        shares = (differ.T @ seen + EXPECTED_ROWS * DIFFER) / rows
        mean = (gaps @ seen + EXPECTED_ROWS * GAP[0]) / rows
        spread = ((gaps[:, None] - mean) ** 2 * seen).sum(axis=0) + EXPECTED_ROWS * (GAP[1] ** 2 + (GAP[0] - mean) ** 2)
        deviation = np.maximum(1, np.sqrt(spread / rows))
    return chance[:, 1]


def second_charge_review(payments: DataFrame) -> DataFrame:
    """Every successful payment beside the kept one, with the chance that it was a charge of its own.

    ``verdict`` is ``second_charge`` from a chance of one half up, else
    ``double_log``.  Rows delivered twice count once, and payments without an
    order are left out.  All payments of an order weigh as much as one in
    learning, so that a retry storm does not decide for everybody.
    """
    compared = _compared(payments)
    names = ["doublings", "amount_differs", "method_differs", "currency_differs"]
    # A few hundred combinations of outcomes exist, whatever the number of payments.
    per_order = compared.groupBy("order_id", *names).count()
    sizes = compared.groupBy("order_id").agg(F.count("*").alias("size"))
    seen = per_order.join(sizes, "order_id").groupBy(*names).agg(F.sum(F.col("count") / F.col("size")).alias("weight"))
    rows = np.array(sorted(tuple(r) for r in seen.collect())).reshape(-1, len(names) + 1)
    chances = _learn(rows[:, 0], rows[:, 1:-1], rows[:, -1])
    learned = payments.sparkSession.createDataFrame(
        [(*map(int, row[:-1]), float(chance)) for row, chance in zip(rows, chances)],
        ", ".join(f"{n} int" for n in names) + ", second_charge_probability double")
    return compared.join(F.broadcast(learned), names).select(
        "payment_id", "order_id", "payment_amount", "currency", "kept_payment_id", "second_charge_probability",
        F.when(F.col("second_charge_probability") >= 0.5, "second_charge").otherwise("double_log").alias("verdict"))
