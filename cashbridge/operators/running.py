"""Running totals that split a key with very many rows over several tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: list[str], bucket: Column, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over a row and all rows before it with the same ``keys``.

    ``bucket`` cuts a key's rows into consecutive stretches, such as days, and
    ``order`` sorts the rows within one.  Totals per stretch are summed up
    first, so that one task holds a stretch of a key and never all of its
    rows.  Keys and bucket must not be NULL.
    """
    rows = rows.withColumn("_bucket", bucket)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys, "_bucket")
        .agg(F.sum(amount).alias("_sum"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_within", F.sum(amount).over(within))
        .join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_bucket", "_start", "_within")
    )
