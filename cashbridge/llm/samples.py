"""Samples of labelled texts for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.llm.storage import stored


def sample_texts(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` different texts of ``docs`` with their ``label``, in a fixed order.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``label``; rows without an id or a label are left out.  Copies of a text
    count once per label, so that a frequent text does not fill the sample.
    Every label gives its first tenth of ``size`` before any gives more, so
    that rare labels stay; the rest is as frequent as in the table.

    Only ids, labels and hashes are compared.  Each label is first cut down to
    the lowest hashes, a few more than can be chosen, and only the texts that
    are chosen leave the task that reads them.
    """
    hashed = docs.select("doc_id", F.xxhash64("text").alias("h")).join(labels.select("doc_id", label), "doc_id")
    different = stored(hashed.where(F.col(label).isNotNull()).groupBy(label, "h").agg(F.min("doc_id").alias("doc_id")), "different-texts")
    counts = different.groupBy(label).agg(F.count("*").alias("texts"))
    # Hashes are spread evenly, so that a share of their range holds that share of the texts.
    position = F.col("h").cast("double") / 2.0 ** 64 + 0.5
    lowest = different.join(F.broadcast(counts), label).where(position * F.col("texts") <= 1.2 * size + 100)
    place = F.row_number().over(Window.partitionBy(label).orderBy("h"))
    chosen = stored(lowest.withColumn("place", place).where(F.col("place") <= size)
                    .orderBy(F.least("place", F.lit(size // 10 + 1)), "h", label).limit(size).select("doc_id", "h", label), "sample")
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.xxhash64("text") == F.col("h"))
            .dropDuplicates(["h", label]).orderBy("h", label).select("text", label))


def sample_pieces(rows: DataFrame, column: str, key: str, size: int, chars: int) -> DataFrame:
    """``size`` of ``rows`` at most, in a fixed order, with a piece of ``column`` instead of the whole text.

    Rows without text are passed over.  The rows whose ``key`` hashes lowest are
    taken, and of a text longer than ``chars`` characters a piece that begins at
    a place set by the same hash, so that pieces come from all parts of texts.
    Only a few more rows than are taken leave the tasks that read them.
    """
    filled = rows.where(F.length(column) > 0)
    order = F.xxhash64(key, F.length(column))
    # Hashes are spread evenly, so that a share of their range holds that share of the rows.
    low = filled.where((order.cast("double") / 2.0 ** 64 + 0.5) * filled.count() <= 1.2 * size + 100)
    start = F.pmod(order, F.greatest(F.lit(1), F.length(column) - chars + 1)).cast("int") + 1
    pieces = low.withColumns({"order_hash": order, column: F.substr(column, start, F.lit(chars))})
    return pieces.orderBy("order_hash").limit(size).drop("order_hash")
