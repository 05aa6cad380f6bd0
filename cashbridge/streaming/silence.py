"""Alerts for feeds that stop delivering, from the feeds read as one stream.

The stream keeps, per feed and minute, the first and the last time seen.  That
is at most half a million small rows per feed and year, however many rows the
feed delivers.  Every batch only adds to them, and since they are minima and
maxima, rows and batches that come twice change nothing.

Silences are read off the kept minutes against a clock.  An alert therefore
needs no new row to arrive, and a late row shortens, splits or removes a
silence by itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashbridge.sources.feeds import FEED_TABLES
from cashbridge.sources.streams import read_feed_stream

#: The time that shows a feed is alive, and the hours of silence to warn of and to treat as an error.
LIMITS = {
    "orders": ("updated_at", 36, 48),
    "payments": ("attempted_at", 36, 48),
    "refunds": ("processed_at", 36, 48),
    "shipping": ("shipped_at", 72, 96),
}
SEEN = "feed string, minute timestamp_ntz, first_at timestamp_ntz, last_at timestamp_ntz"


class FeedSilence:
    """Follows the four feeds and keeps what it has seen under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _summarise(self, rows: DataFrame, batch_id: int) -> None:
        (rows.groupBy("feed", F.date_trunc("minute", "at").alias("minute"))
         .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
         .write.mode("append").parquet(f"{self.root}/seen"))

    def follow(self, locations: dict[str, str], max_files_per_trigger: int | None = None) -> None:
        """Take in all files that are new since the last call."""
        feeds = [
            read_feed_stream(self.spark, locations[feed], FEED_TABLES[feed][1], max_files_per_trigger)
            .select(F.lit(feed).alias("feed"), F.col(at).alias("at")).where("at IS NOT NULL")
            for feed, (at, _, _) in LIMITS.items()
        ]
        (reduce(DataFrame.unionByName, feeds).writeStream.foreachBatch(self._summarise)
         .option("checkpointLocation", f"{self.root}/checkpoint").trigger(availableNow=True).start().awaitTermination())

    def silences(self, as_of: str) -> DataFrame:
        """Every silence before ``as_of`` (a whole minute), and the longest stretch of a feed without any.

        ``silent_until`` is NULL while the silence lasts.  Stretches within one
        minute are not told apart.
        """
        clock = F.lit(as_of).cast("timestamp_ntz")
        minutes = (self.spark.read.schema(SEEN).parquet(f"{self.root}/seen").where(F.col("minute") < clock)
                   .groupBy("feed", "minute").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")))
        next_at = F.lead("first_at").over(Window.partitionBy("feed").orderBy("minute"))
        limits = F.create_map(*(F.lit(x) for feed, (_, warn, error) in LIMITS.items() for x in (feed, [warn, error])))
        length = F.timestamp_diff("MICROSECOND", F.col("silent_from"), F.coalesce("silent_until", clock))
        longer_than = lambda i: F.col("length") > F.element_at(limits, F.col("feed"))[i].cast("long") * 3_600_000_000
        stretches = (
            minutes.select("feed", F.col("last_at").alias("silent_from"), next_at.alias("silent_until"))
            .withColumn("length", length)
            .withColumn("status", F.when(longer_than(1), "error").when(longer_than(0), "warn").otherwise("pass"))
        )
        longest = F.row_number().over(Window.partitionBy("feed").orderBy(F.desc("length"), "silent_from"))
        # A feed with a silence has a silence as its longest stretch, so that no passing row is left.
        return (stretches.withColumn("place", longest).where("status <> 'pass' OR place = 1")
                .select("feed", "silent_from", "silent_until", F.floor(F.col("length") / 1_000_000).alias("silent_seconds"), "status"))
