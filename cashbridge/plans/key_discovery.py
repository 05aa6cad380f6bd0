"""The column sets that identify a feed's rows, found by a level-wise search."""

from __future__ import annotations

import uuid
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from cashbridge.sources.sinks import publish_table, storage_root


def _hashed(rows: DataFrame, column_sets: list[tuple[str, ...]]) -> DataFrame:
    """One row per row and column set: the set's place in the list (``columns``) and a hash of the row's ``values`` in it.

    Most sets give nearly every row a hash of its own, and all of them are
    shuffled.  128 bits in binary are enough to tell any number of rows apart.
    """
    # NULL and text need marks, or ('a', NULL) and (NULL, 'a') would look alike.
    value = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-"))
    short_hash = lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 32))
    return rows.select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("columns"), short_hash(F.to_json(F.array(*map(value, chosen)))).alias("values"))
        for i, chosen in enumerate(column_sets)))))


def _collisions(rows: DataFrame, column_sets: list[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """For each column set, the number of rows that agree in it with another row; one pass for all sets."""
    found = (
        _hashed(rows, column_sets).groupBy("columns", "values").count().where("count > 1")
        .groupBy("columns").agg(F.sum("count").alias("rows")).collect()
    )
    counts = {column_sets[r["columns"]]: r["rows"] for r in found}
    return {chosen: counts.get(chosen, 0) for chosen in column_sets}


def feed_keys(rows: DataFrame, max_share: float = 0.02) -> list[tuple[str, int, int]]:
    """(columns, distinct rows, colliding rows) of every smallest set of id and text columns that is a key.

    A key may be broken by up to ``max_share`` of the rows.  Sets are tried by
    size; one that holds a known key is never counted, since it is a key too
    but not a smallest one.
    """
    names = [f.name for f in rows.schema if isinstance(f.dataType, (LongType, StringType))]
    # Every level reads the columns in question again, but repeated rows are removed only once.
    rows = publish_table(rows.distinct().select(names), storage_root(rows.sparkSession, "work", uuid.uuid4().hex), "distinct_rows")
    total = rows.count()
    keys: dict[tuple[str, ...], int] = {}
    for size in range(1, len(names) + 1) if total else ():
        open_sets = [c for c in combinations(names, size) if not any(set(k) <= set(c) for k in keys)]
        if not open_sets:
            break
        keys |= {c: n for c, n in _collisions(rows, open_sets).items() if n <= max_share * total}
    return [(", ".join(columns), total, colliding) for columns, colliding in keys.items()]


def feed_key_discovery(spark: SparkSession, feeds: dict[str, DataFrame], max_share: float = 0.02) -> DataFrame:
    """All keys of all ``feeds``.  A feed without rows, or whose rows no columns tell apart, gives none."""
    found = [[(name, *key) for key in feed_keys(rows, max_share)] for name, rows in feeds.items()]
    return spark.createDataFrame(reduce(list.__add__, found, []),
                                 "feed string, key_columns string, distinct_rows bigint, colliding_rows bigint")
