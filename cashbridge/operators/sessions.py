"""Retry sessions: an order's payment attempts split by gaps of quiet.

A session is a maximal run of attempts in which each follows the previous one
by at most ``gap``; a strictly longer gap starts a new session.

Plan (skew-proof): attempts are first rolled up into fixed time buckets of
width ``gap`` per order.  Two attempts in one bucket are less than ``gap``
apart, so a session can only break *between* buckets; the rollup is a hash
aggregate combined map-side, so a retry storm with millions of attempts on one
order collapses to at most one row per bucket before any shuffle.  The
window that finds breaks then runs over buckets, and an order has at most
(time span / gap) non-empty buckets — a bound set by the calendar, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: str) -> F.Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp (no time-zone shift)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(ts))


def retry_sessions(payments: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per (order, session) with its first and last attempt and counts."""
    gap = gap_minutes * 60 * 1_000_000
    rows = payments.where(F.col("order_id").isNotNull()).select(
        "order_id", "attempted_at", "payment_status"
    )
    buckets = rows.groupBy(
        "order_id", F.floor(_micros("attempted_at") / F.lit(gap)).alias("bucket")
    ).agg(
        F.min("attempted_at").alias("first_at"),
        F.max("attempted_at").alias("last_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("payment_status") == "failed").alias("failed"),
        F.count_if(F.col("payment_status") == "succeeded").alias("succeeded"),
    )
    w = Window.partitionBy("order_id").orderBy("bucket")
    previous_last = F.lag("last_at").over(w)
    quiet = F.timestamp_diff("MICROSECOND", previous_last, F.col("first_at"))
    starts = buckets.withColumn(
        "_starts", F.when(previous_last.isNull() | (quiet > gap), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_session", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("order_id", "_session").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("succeeded").cast("bigint").alias("succeeded"),
    ).select("order_id", "session_start", "session_end", "attempts", "failed", "succeeded")


def attempt_position(payments: DataFrame) -> DataFrame:
    """Add ``attempt_position``: 1 + the number of the order's attempts strictly earlier.

    Computed in three levels so no task ever holds one order's whole history:
    attempts before the row's day (a running sum over the order's days), before
    its minute within the day (a running sum over at most 1,440 minutes), and
    its rank within the minute.  Each window runs over rows whose count is
    bounded by the calendar, not by the number of attempts.  Rows without an
    order id (or attempt time) get a NULL position.
    """
    rows = payments.withColumn("_day", F.to_date("attempted_at")).withColumn(
        "_minute", (F.hour("attempted_at") * 60 + F.minute("attempted_at")).cast("int")
    )
    per_day = rows.groupBy("order_id", "_day").agg(F.count(F.lit(1)).alias("_n_day"))
    days = Window.partitionBy("order_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_before_day", F.coalesce(F.sum("_n_day").over(days), F.lit(0)))
    per_minute = rows.groupBy("order_id", "_day", "_minute").agg(F.count(F.lit(1)).alias("_n_min"))
    minutes = (
        Window.partitionBy("order_id", "_day").orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    )
    per_minute = per_minute.withColumn(
        "_before_minute", F.coalesce(F.sum("_n_min").over(minutes), F.lit(0))
    )
    within = Window.partitionBy("order_id", "_day", "_minute").orderBy("attempted_at")
    keys_day = ["order_id", "_day"]
    keys_minute = ["order_id", "_day", "_minute"]
    joined = (
        rows.withColumn("_rank", F.rank().over(within))
        .join(per_day.select(*keys_day, "_before_day"), keys_day, "left")
        .join(per_minute.select(*keys_minute, "_before_minute"), keys_minute, "left")
    )
    position = F.col("_before_day") + F.col("_before_minute") + F.col("_rank")
    return joined.withColumn("attempt_position", position.cast("bigint")).drop(
        "_day", "_minute", "_rank", "_before_day", "_before_minute"
    )
