"""Sinks: views for ad hoc SQL and tables published atomically per run.

Storage is append-only.  A writer puts every table of a run into a folder of
its own attempt, ``<root>/runs/<run_id>/<attempt>/<table>``, and then commits
by creating the marker ``<root>/commits/<run_id>@<attempt>``.  Readers take
the newest committed run (and, for a run committed twice, its newest attempt),
so a run that fails part way leaves the previous run's tables readable, and
rerunning a run id publishes a fresh attempt instead of touching files an
earlier process wrote.  Files go through Hadoop's FileSystem API, so the same
code works on a local folder, HDFS or an object store mounted by the cluster.

Nothing is deleted: retention belongs to whoever owns the storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to ``spark.sql`` under ``name`` without storing anything."""
    df.createOrReplaceTempView(name)
    return df


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath, jvm


def new_run_id() -> str:
    """Sortable, unique run id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_attempt_id() -> str:
    """Sortable id of one writing attempt (UTC time to the microsecond, random suffix)."""
    return new_run_id()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the visible entries of ``folder`` (empty when it does not exist).

    Hidden names (checksum files such as ``.x.crc``, ``_SUCCESS``) are skipped,
    as Spark's own readers skip them.
    """
    fs, path, _ = _fs(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return [n for n in names if not n.startswith((".", "_"))]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, jpath, _ = _fs(spark, path)
    fs.create(jpath, False).close()


class TableStore:
    """A folder of tables replaced together, one committed run at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = new_attempt_id()

    def run_path(self, run_id: str, table: str, attempt: str | None = None) -> str:
        attempt = self.attempt if attempt is None else attempt
        if not attempt:
            # Runs committed before attempts were recorded keep tables directly under the run.
            return f"{self.root}/runs/{run_id}/{table}"
        return f"{self.root}/runs/{run_id}/{attempt}/{table}"

    def write(self, run_id: str, table: str, df: DataFrame) -> str:
        """Write one table of this attempt's run (rewriting only this attempt's own folder)."""
        path = self.run_path(run_id, table)
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, run_id: str) -> None:
        """Make this attempt of ``run_id`` the current run by creating its commit marker."""
        touch(self.spark, f"{self.root}/commits/{run_id}@{self.attempt}")

    def _commits(self) -> list[tuple[str, str]]:
        """(run id, attempt) of every commit; a marker without an attempt has attempt ''."""
        names = list_names(self.spark, f"{self.root}/commits")
        return sorted(tuple(name.split("@", 1)) if "@" in name else (name, "") for name in names)

    def committed_runs(self) -> list[str]:
        return sorted({run for run, _ in self._commits()})

    def current_run(self) -> str | None:
        commits = self._commits()
        return commits[-1][0] if commits else None

    def read(self, table: str) -> DataFrame:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no committed run under {self.root}")
        run_id, attempt = commits[-1]
        return self.spark.read.parquet(self.run_path(run_id, table, attempt))

    def publish(self, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
        """Write all ``tables`` for one run, then commit it; returns the run id."""
        run_id = run_id or new_run_id()
        for name, df in tables.items():
            self.write(run_id, name, df)
        self.commit(run_id)
        return run_id


def publish_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Store a single report under ``root`` as a new committed run and read it back."""
    store = TableStore(df.sparkSession, root)
    store.publish({name: df})
    return store.read(name)


def storage_root(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint location.

    The location comes from ``spark.checkpoint.dir`` (or the checkpoint
    directory set on the SparkContext); there is no machine-local fallback.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return "/".join([base.rstrip("/"), "cashbridge", *parts])
