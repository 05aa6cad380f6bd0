"""Shifts in the values of money columns, from summaries kept per day.

A declared check sees a wrong value but not that all values have moved.  Each
day's values are summed up in a quantile sketch of a few kilobytes.  Sketches
of days merge into months, and neighbouring months are compared by the largest
distance between their distributions (the two-sample Kolmogorov-Smirnov test).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashbridge.functions.columns import month_start
from cashbridge.sources.feeds import RawFeeds
from cashbridge.sources.sinks import list_names, new_run_id, touch

#: Feed, money column and the time that a value belongs to.
WATCHED = (
    ("orders", "order_amount", "created_at"),
    ("payments", "amount", "attempted_at"),
    ("payments", "gateway_fee", "attempted_at"),
    ("refunds", "refund_amount", "requested_at"),
    ("shipping", "shipping_cost", "shipped_at"),
)
#: Size of a sketch: shares read from one are off by less than 0.005.
SKETCH_SIZE = 1000
#: Shares at which values are compared; 400 steps add at most 0.0025 on either side.
STEPS = 400
LEAST_DISTANCE, CRITICAL = 0.05, 1.95


class FeedProfiles:
    """Summaries per feed, column and day under ``root``, added run by run.

    A run covers a range of days and stands for all of it: days summed up
    again replace what earlier runs say about them, also when their rows are
    gone.  A run counts once it is committed; nothing is overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def take_in(self, raw: RawFeeds, first: str | None = None, end: str | None = None) -> None:
        """Sum up the days from ``first`` up to but not including ``end`` (``YYYY-MM-DD``); by default all days."""
        run, parts = new_run_id(), []
        for feed, column, at in WATCHED:
            rows = raw.feed(feed).select(F.col(at).alias("at"), F.col(column).cast("double").alias("value"))
            rows = rows.where("at IS NOT NULL AND value IS NOT NULL")
            if first:
                rows = rows.where(F.col("at") >= F.lit(first).cast("timestamp_ntz"))
            if end:
                rows = rows.where(F.col("at") < F.lit(end).cast("timestamp_ntz"))
            parts.append(rows.groupBy(F.to_date("at").alias("day")).agg(
                F.count("*").alias("value_count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"),
            ).select(F.lit(run).alias("run"), F.lit(feed).alias("feed"), F.lit(column).alias("column_name"), "*"))
        summaries = parts[0]
        for part in parts[1:]:
            summaries = summaries.unionByName(part)
        summaries.coalesce(8).write.mode("append").partitionBy("run").parquet(f"{self.root}/days")
        touch(self.spark, f"{self.root}/runs/{run}@{first or ''}@{end or ''}")

    def days(self) -> DataFrame:
        """The newest summary of every feed, column and day."""
        runs = self.spark.createDataFrame(
            [(run, first or "0001-01-01", end or "9999-12-31") for run, first, end in
             (name.split("@") for name in list_names(self.spark, f"{self.root}/runs"))],
            "run string, first string, end string",
        ).select("run", F.to_date("first").alias("first"), F.to_date("end").alias("end"))
        stored = self.spark.read.schema(
            "feed string, column_name string, day date, value_count bigint, sketch binary, run string"
        ).parquet(f"{self.root}/days").join(F.broadcast(runs.select("run")), "run", "left_semi")
        newer = runs.withColumnRenamed("run", "newer_run")
        covered = (F.col("newer_run") > F.col("run")) & (F.col("day") >= F.col("first")) & (F.col("day") < F.col("end"))
        return stored.join(F.broadcast(newer), covered, "left_anti")

    def drift(self) -> DataFrame:
        """Every month compared with the calendar month before it, where both have values."""
        months = self.days().groupBy("feed", "column_name", month_start("day").alias("month")).agg(
            F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("sketch").alias("sketch"))
        # The value at every step of the distribution.  The share at or below a value is the last step that it reaches.
        steps = F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1)))
        months = months.select("feed", "column_name", "month", "value_count",
                               F.kll_sketch_get_quantile_double("sketch", steps).alias("values"))
        by_month = Window.partitionBy("feed", "column_name").orderBy("month")
        earlier = lambda c: F.lag(c).over(by_month).alias(f"earlier_{c}")
        pairs = (months.select("*", *map(earlier, ("month", "value_count", "values")))
                 .where(F.col("earlier_month") == F.add_months("month", -1)))
        pair = ["feed", "column_name", "month", "value_count", "earlier_value_count"]
        both = pairs.select(*pair, F.explode(F.array(
            F.struct(F.lit(True).alias("current"), "values"),
            F.struct(F.lit(False).alias("current"), F.col("earlier_values").alias("values")))).alias("side"))
        points = (
            both.select(*pair, "side.current", F.posexplode("side.values").alias("step", "value"))
            .groupBy(*pair, "value")
            .agg(F.max(F.when(F.col("current"), F.col("step"))).alias("reached"),
                 F.max(F.when(~F.col("current"), F.col("step"))).alias("earlier_reached"))
        )
        up_to = Window.partitionBy(*pair).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
        share = lambda reached: F.coalesce(F.max(reached).over(up_to), F.lit(0)) / STEPS
        apart = points.withColumn("apart", F.abs(share("reached") - share("earlier_reached")))
        chance = CRITICAL * F.sqrt(1 / F.col("value_count") + 1 / F.col("earlier_value_count"))
        return (
            apart.groupBy(*pair).agg(F.round(F.max("apart"), 6).alias("distance"))
            .select("feed", "column_name", "month", "value_count", "distance",
                    (F.col("distance") > F.greatest(F.lit(LEAST_DISTANCE), chance)).alias("drifted"))
        )
