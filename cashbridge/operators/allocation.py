"""Refunds assigned to the captures they repay, first in, first out.

Laid end to end, an order's captures and its refunds are two rulers that
start at the same point.  A refund repays the captures that lie beside it, and
what reaches past the last capture repays none.  Between two neighbouring
marks, on whichever ruler, lie one capture and one refund, so one sorted pass
over all marks finds every allocation without pairing captures with refunds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL
from cashbridge.operators.running import running_totals
from cashbridge.operators.settlement import successful

#: An order with more captures and refunds than this is cut into stretches of about so many.
STRETCH_ROWS = 10_000


def _entries(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Captures and refunds of refunded orders, each once: order, ids, time and amount."""
    repaid = (
        refunds.where("refund_status = 'completed' AND refund_amount > 0")
        .dropDuplicates(["refund_id"])
        .select("order_id", F.lit(False).alias("is_capture"), F.col("refund_id").alias("id"),
                F.col("refunded_at").alias("at"), F.col("refund_amount").alias("amount"))
    )
    captured = (
        successful(payments).where("payment_amount > 0")
        .join(repaid.select("order_id"), "order_id", "left_semi")
        .dropDuplicates(["payment_id"])
        .select("order_id", F.lit(True).alias("is_capture"), F.col("payment_id").alias("id"),
                F.col("processed_at").alias("at"), F.col("payment_amount").alias("amount"))
    )
    return captured.unionByName(repaid)


def refund_allocation(payments: DataFrame, refunds: DataFrame, stretch_rows: int = STRETCH_ROWS) -> DataFrame:
    """One row per completed refund and capture with money between them.

    Captures are repaid in the order of ``processed_at`` (NULL last), then id,
    by refunds in the order of ``refunded_at`` (NULL last), then id.  Money
    beyond all captures of the order has ``payment_id`` NULL.  Only the order
    counts, whatever payment or currency a refund names.  Rows delivered twice
    count once; amounts of zero or less take no part.
    """
    day = F.coalesce(F.to_date("at"), F.lit("9999-12-31").cast("date"))
    first_in = [F.col("at").asc_nulls_last(), F.col("id")]
    entries = _entries(payments, refunds)
    placed = running_totals(entries, ["order_id", "is_capture"], day, first_in, "amount", "upper")

    # The few orders with very many entries are cut at round distances; every other order is one stretch.
    busy = (
        entries.groupBy("order_id").agg(F.count("*").alias("n"), F.sum("amount").alias("money"))
        .where(F.col("n") > stretch_rows)
        .select("order_id", F.ceil(F.col("money") * stretch_rows / F.col("n")).cast("decimal(38,0)").alias("width"))
    )
    stretches = F.when(F.col("width").isNull(), F.array(F.lit(0).cast("long"))).otherwise(
        F.sequence(F.expr("(upper - amount) DIV width"), F.expr("(upper - 0.01) DIV width")))
    cut = lambda n: (n * F.col("width")).cast(MONEY_TOTAL)
    marks = (
        placed.join(busy, "order_id", "left")
        .withColumn("stretch", F.explode(stretches))
        .select("order_id", "stretch", F.coalesce(cut(F.col("stretch")), F.lit(0).cast(MONEY_TOTAL)).alias("floor"),
                F.least(F.col("upper").cast(MONEY_TOTAL), cut(F.col("stretch") + 1)).alias("mark"),
                F.when(F.col("is_capture"), F.col("id")).alias("payment_id"),
                F.when(~F.col("is_capture"), F.col("id")).alias("refund_id"))
    )

    # From the highest mark down, the last capture and refund seen are those that reach over a mark.
    down = Window.partitionBy("order_id", "stretch").orderBy(F.desc("mark"))
    seen = down.rowsBetween(Window.unboundedPreceding, 0)
    pieces = marks.select(
        "order_id",
        F.last("refund_id", ignorenulls=True).over(seen).alias("refund_id"),
        F.last("payment_id", ignorenulls=True).over(seen).alias("payment_id"),
        (F.col("mark") - F.coalesce(F.lead("mark").over(down), F.col("floor"))).alias("money"),
    )
    return (
        pieces.where("refund_id IS NOT NULL AND money > 0")
        .groupBy("refund_id", "payment_id", "order_id")
        .agg(F.sum("money").cast(MONEY_TOTAL).alias("allocated_amount"))
    )
