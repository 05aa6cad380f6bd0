"""Raw feeds: declared schemas and reading.

The four source feeds of the order-to-cash flow are read with their declared
column types and never modified.  Every column is nullable on purpose: the
constraints a feed should satisfy are checked as data by the quality checks,
so a row that breaks one must still load.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", LongType()),
    ("order_status", StringType()),
    ("order_amount", MONEY),
    ("currency", StringType()),
    ("created_at", TS),
    ("updated_at", TS),
)

RAW_PAYMENTS = _schema(
    ("payment_id", LongType()),
    ("order_id", LongType()),
    ("payment_status", StringType()),
    ("amount", MONEY),
    ("currency", StringType()),
    ("payment_method", StringType()),
    ("gateway_fee", MONEY),
    ("attempted_at", TS),
    ("processed_at", TS),
)

RAW_REFUNDS = _schema(
    ("refund_id", LongType()),
    ("order_id", LongType()),
    ("payment_id", LongType()),
    ("refund_amount", MONEY),
    ("currency", StringType()),
    ("refund_reason", StringType()),
    ("refund_status", StringType()),
    ("requested_at", TS),
    ("processed_at", TS),
)

RAW_SHIPPING = _schema(
    ("shipment_id", LongType()),
    ("order_id", LongType()),
    ("carrier", StringType()),
    ("shipping_cost", MONEY),
    ("status", StringType()),
    ("shipped_at", TS),
    ("delivered_at", TS),
)

RAW_DISPUTES = _schema(
    ("event_id", LongType()),
    ("dispute_id", LongType()),
    ("payment_id", LongType()),
    ("event_type", StringType()),
    ("amount", MONEY),
    ("reason", StringType()),
    ("occurred_at", TS),
)

FX_RATES = _schema(
    ("rate_date", DateType()),
    ("currency", StringType()),
    ("usd_per_unit", DecimalType(18, 6)),
)

# Feed name -> (table name in storage, declared schema).
FEED_TABLES: dict[str, tuple[str, StructType]] = {
    "orders": ("raw_orders", RAW_ORDERS),
    "payments": ("raw_payments", RAW_PAYMENTS),
    "refunds": ("raw_refunds", RAW_REFUNDS),
    "shipping": ("raw_shipping", RAW_SHIPPING),
}


def read_feed(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read one raw feed stored as Parquet at ``location`` against ``schema``.

    ``location`` may be a file, a directory of part files or a glob.  The
    declared schema is applied on read (schema on read): no footer is used for
    inference, a file whose column has another type fails the scan, and
    column pruning and filters reach the Parquet reader.
    """
    return spark.read.schema(schema).parquet(location)


def read_feed_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read one raw feed from the catalog table ``table``, its columns taken by name and cast to ``schema``."""
    return spark.table(table).select(*(F.col(f.name).cast(f.dataType) for f in schema))


def feed_path(root: str, table: str) -> str:
    """Location of ``table`` under a folder of Parquet tables."""
    return os.path.join(root, f"{table}.parquet")


class RawFeeds:
    """The four raw feeds, before staging.

    Built either from DataFrames or from a folder; a feed read from a folder
    is opened on first use, so a job touching one feed lists only that table.
    """

    def __init__(
        self,
        orders: DataFrame | None = None,
        payments: DataFrame | None = None,
        refunds: DataFrame | None = None,
        shipping: DataFrame | None = None,
        *,
        spark: SparkSession | None = None,
        root: str | None = None,
    ):
        self._frames = {"orders": orders, "payments": payments, "refunds": refunds, "shipping": shipping}
        self._spark = spark
        self._root = root

    def feed(self, name: str) -> DataFrame:
        df = self._frames[name]
        if df is None:
            if self._spark is None or self._root is None:
                raise ValueError(f"feed {name!r} was not given")
            table, schema = FEED_TABLES[name]
            df = read_feed(self._spark, feed_path(self._root, table), schema)
            self._frames[name] = df
        return df

    @property
    def orders(self) -> DataFrame:
        return self.feed("orders")

    @property
    def payments(self) -> DataFrame:
        return self.feed("payments")

    @property
    def refunds(self) -> DataFrame:
        return self.feed("refunds")

    @property
    def shipping(self) -> DataFrame:
        return self.feed("shipping")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.feed(name) for name in FEED_TABLES}


def read_raw_feeds(spark: SparkSession, root: str) -> RawFeeds:
    """The four raw feeds under a folder holding ``raw_<feed>.parquet``, opened lazily."""
    return RawFeeds(spark=spark, root=root)


def read_raw_tables(spark: SparkSession, tables: dict[str, str]) -> RawFeeds:
    """The raw feeds from catalog tables, as ``{"orders": "shop.raw_orders", ...}``."""
    return RawFeeds(**{feed: read_feed_table(spark, name, FEED_TABLES[feed][1]) for feed, name in tables.items()})


def read_disputes(spark: SparkSession, root: str) -> DataFrame:
    """Dispute events from the payment gateway."""
    return read_feed(spark, feed_path(root, "raw_disputes"), RAW_DISPUTES)


def read_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily reference rates (US dollars per unit of currency)."""
    return read_feed(spark, feed_path(root, "fx_rates"), FX_RATES)
