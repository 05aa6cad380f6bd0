"""Streaming reads of the raw feeds and keyed tables that streams keep current."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cashbridge.sources.sinks import _fs, list_names, new_attempt_id, touch


def _is_dir(spark: SparkSession, location: str) -> bool:
    fs, path, _ = _fs(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def read_feed_stream(
    spark: SparkSession, location: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a raw feed as a stream of Parquet files with its declared schema.

    ``location`` is a folder that files are added to, or a single file.  A
    single file is given to the file source as a one-file glob pattern, since
    the source otherwise takes the path itself as the table's base folder.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = location.rstrip("/")
    if not _is_dir(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for stored keyed tables: the session's shuffle partition count.

    Buckets are the unit a batch rewrites, so they should be about as many as
    the tasks a shuffle is planned with - more on a larger cluster.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def stored_buckets(spark: SparkSession, root: str, buckets: int | None = None) -> int:
    """The bucket count that the table under ``root`` was created with; a new table takes ``buckets``.

    Rows are found by their bucket, so the count never changes once it is
    written down, whatever the session is set to when the table is reopened.
    """
    known = list_names(spark, f"{root}/bucket_count")
    if known:
        return int(min(known, key=int))
    count = int(buckets or default_buckets(spark))
    touch(spark, f"{root}/bucket_count/{count}")
    return count


def bucket_of(key: str, buckets: int) -> F.Column:
    """Stable bucket of a key: 64-bit hash modulo the bucket count (NULL keys share one)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(int(buckets))).cast("int")


class BucketedTable:
    """A Parquet table hash-partitioned into buckets, updated by adding versions.

    Layout: ``data/bucket=<b>/version=<v>/`` plus a marker ``commits/<v>`` per
    committed version.  A writer appends a new version holding the buckets it
    replaces (append mode: no file is ever overwritten or deleted) and then
    commits it; a reader takes, per bucket, the newest committed version, and
    partition pruning reads only those folders.  Upserting a batch therefore
    writes a fraction of the table, a reader never sees a half-written
    version, and a rerun of a batch adds an equal version.  Versions are
    numbered, each one above the highest committed so far, so their order
    does not depend on any machine's clock.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.buckets = stored_buckets(spark, self.root, buckets)

    @property
    def data_path(self) -> str:
        return f"{self.root}/data"

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", bucket_of(self.key, self.buckets))

    def live_versions(self, buckets: list[int] | None = None) -> dict[int, str]:
        """bucket -> its newest committed version."""
        committed = set(list_names(self.spark, f"{self.root}/commits"))
        fs, pattern, _ = _fs(self.spark, f"{self.data_path}/bucket=*/version=*")
        wanted = None if buckets is None else {int(b) for b in buckets}
        live: dict[int, str] = {}
        for status in fs.globStatus(pattern) or []:
            path = status.getPath()
            version = path.getName().split("=", 1)[1]
            bucket = int(path.getParent().getName().split("=", 1)[1])
            if version not in committed or (wanted is not None and bucket not in wanted):
                continue
            if bucket not in live or version > live[bucket]:
                live[bucket] = version
        return live

    def exists(self) -> bool:
        return bool(self.live_versions())

    def _read_live(self, live: dict[int, str]) -> DataFrame:
        keys = [f"{b}:{v}" for b, v in live.items()]
        tag = F.concat(F.col("bucket").cast("string"), F.lit(":"), F.col("version"))
        return self.spark.read.parquet(self.data_path).where(tag.isin(keys)).drop("version")

    def read(self) -> DataFrame:
        live = self.live_versions()
        if not live:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self._read_live(live)

    def read_buckets(self, buckets: list[int]) -> DataFrame | None:
        live = self.live_versions(buckets)
        return self._read_live(live) if live else None

    def _next_number(self) -> str:
        # Versions named by time, as earlier tables have them, sort before the letter.
        numbers = [int(name[1:13]) for name in list_names(self.spark, f"{self.root}/commits") if name.startswith("n")]
        return f"n{max(numbers, default=0) + 1:012d}"

    def has_batch(self, batch_id: str) -> bool:
        """Whether a version of ``batch_id`` is committed."""
        return any(name.endswith(f"-{batch_id}") for name in list_names(self.spark, f"{self.root}/commits"))

    def replace_buckets(self, df: DataFrame, batch_id: str) -> str:
        """Add a version replacing every bucket present in ``df`` (which has a ``bucket`` column)."""
        return self._add_version(df.repartition("bucket"), batch_id)

    def replace_keys(self, df: DataFrame, buckets: list[int], batch_id: str) -> str:
        """Add a version of ``buckets`` in which each key of ``df`` has the rows of ``df`` only, and other keys stay.

        Stored and new rows meet in the shuffle that deals them to their
        buckets, so the stored table is shuffled once.
        """
        stored = self.read_buckets(buckets)
        if stored is None:
            return self.replace_buckets(df, batch_id)
        both = df.withColumn("_new", F.lit(1)).unionByName(stored.select(*df.columns, F.lit(0).alias("_new")))
        newest = F.max("_new").over(Window.partitionBy("bucket", self.key))
        kept = both.repartition("bucket").withColumn("_newest", newest).where("_new = _newest")
        return self._add_version(kept.drop("_new", "_newest"), batch_id)

    def _add_version(self, df: DataFrame, batch_id: str) -> str:
        version = f"{self._next_number()}-{uuid.uuid4().hex[:8]}-{batch_id}"
        (
            df.withColumn("version", F.lit(version))
            .write.mode("append")
            .partitionBy("bucket", "version")
            .parquet(self.data_path, compression="zstd")
        )
        touch(self.spark, f"{self.root}/commits/{version}")
        return version


class FeedHistory:
    """Every raw row received for some feeds, bucketed by order id, append-only.

    Layout: ``<feed>/bucket=<b>/version=<v>/`` per feed plus a marker
    ``applied/<batch>@<v>`` per applied batch.  Rows of a batch are stored as
    a new version; only versions of applied batches (and the batch being
    applied) are read back, so rows of an attempt that stopped before it was
    marked are ignored when the batch is applied again.
    """

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType], buckets: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.buckets = int(buckets)

    def applied(self) -> dict[str, str]:
        """Applied batch id -> its version."""
        return dict(name.split("@", 1) for name in list_names(self.spark, f"{self.root}/applied"))

    def is_applied(self, batch_id: str) -> bool:
        return str(batch_id) in self.applied()

    def new_version(self, batch_id: str) -> str:
        return f"{new_attempt_id()}-b{batch_id}"

    def append(self, feed: str, rows: DataFrame, version: str) -> None:
        (
            rows.withColumn("bucket", bucket_of("order_id", self.buckets))
            .withColumn("version", F.lit(version))
            .repartition("bucket")
            .write.mode("append")
            .partitionBy("bucket", "version")
            .parquet(f"{self.root}/{feed}", compression="zstd")
        )

    def mark_applied(self, batch_id: str, version: str) -> None:
        touch(self.spark, f"{self.root}/applied/{batch_id}@{version}")

    def read(self, feed: str, buckets: list[int] | None = None, extra_version: str | None = None) -> DataFrame:
        """Rows of ``feed`` from applied batches (and ``extra_version``), optionally in ``buckets``."""
        schema = self.schemas[feed]
        versions = set(self.applied().values())
        if extra_version:
            versions.add(extra_version)
        fs, path, _ = _fs(self.spark, f"{self.root}/{feed}")
        if not versions or not fs.exists(path):
            return self.spark.createDataFrame([], schema)
        cond = F.col("version").isin(sorted(versions))
        if buckets is not None:
            cond = cond & F.col("bucket").isin([int(b) for b in buckets])
        return self.spark.read.parquet(f"{self.root}/{feed}").where(cond).select(*schema.fieldNames())

    def touched(self, batch: dict[str, DataFrame]) -> tuple[DataFrame | None, list[int]]:
        """Distinct non-NULL order ids in a batch, and their buckets (at most the bucket count)."""
        ids = None
        for rows in batch.values():
            part = rows.select("order_id").where(F.col("order_id").isNotNull())
            ids = part if ids is None else ids.unionByName(part)
        if ids is None:
            return None, []
        ids = ids.distinct().withColumn("bucket", bucket_of("order_id", self.buckets))
        buckets = sorted(r["bucket"] for r in ids.select("bucket").distinct().collect())
        return ids.select("order_id"), buckets
