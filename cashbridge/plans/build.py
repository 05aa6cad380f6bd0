"""One reconciliation over a set of feeds: staged feeds, settlements, ledger, reports.

Everything is a lazy DataFrame; nothing runs until a report is written or
collected.  When several reports are built from the same ledger, call
``materialize`` first: it writes settlements and the ledger as Parquet under
the cluster's checkpoint folder, so later reports read the stored tables
instead of recomputing the joins, and a lost executor does not replay the
whole chain.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cashbridge.operators.attempts import order_attempts
from cashbridge.operators.ledger import (
    RecognitionPolicy,
    either_date_policy,
    order_facts,
    classify_revenue,
    LEDGER_COLUMNS,
)
from cashbridge.operators.settlement import refunds_per_order, settle_payments
from cashbridge.plans import reports
from cashbridge.sources.feeds import RawFeeds, read_raw_feeds
from cashbridge.sources.sinks import storage_root
from cashbridge.sources.staging import StagedFeeds, stage_all


class Reconciliation:
    """Lazily built relations of one reconciliation run."""

    def __init__(self, staged: StagedFeeds, policy: RecognitionPolicy | None = None):
        self.staged = staged
        self.policy = policy or either_date_policy()
        self._settlements: DataFrame | None = None
        self._refunds: DataFrame | None = None
        self._facts: DataFrame | None = None
        self._ledger: DataFrame | None = None
        self._attempts: DataFrame | None = None

    @classmethod
    def from_raw(cls, raw: RawFeeds, policy: RecognitionPolicy | None = None) -> Reconciliation:
        return cls(stage_all(raw), policy)

    @classmethod
    def from_location(
        cls, spark: SparkSession, location: str, policy: RecognitionPolicy | None = None
    ) -> Reconciliation:
        return cls.from_raw(read_raw_feeds(spark, location), policy)

    @property
    def orders(self) -> DataFrame:
        return self.staged.orders

    @property
    def payments(self) -> DataFrame:
        return self.staged.payments

    @property
    def refunds(self) -> DataFrame:
        return self.staged.refunds

    @property
    def shipping(self) -> DataFrame:
        return self.staged.shipping

    @property
    def settlements(self) -> DataFrame:
        if self._settlements is None:
            self._settlements = settle_payments(self.payments)
        return self._settlements

    @property
    def refunds_by_order(self) -> DataFrame:
        if self._refunds is None:
            self._refunds = refunds_per_order(self.refunds)
        return self._refunds

    @property
    def facts(self) -> DataFrame:
        if self._facts is None:
            self._facts = order_facts(
                self.orders, self.settlements, self.refunds_by_order, self.shipping
            )
        return self._facts

    @property
    def ledger(self) -> DataFrame:
        if self._ledger is None:
            self._ledger = classify_revenue(self.facts, self.policy).select(*LEDGER_COLUMNS)
        return self._ledger

    @property
    def attempts(self) -> DataFrame:
        if self._attempts is None:
            self._attempts = order_attempts(self.orders, self.payments)
        return self._attempts

    def with_policy(self, policy: RecognitionPolicy) -> Reconciliation:
        other = Reconciliation(self.staged, policy)
        other._settlements = self._settlements
        other._refunds = self._refunds
        other._facts = self._facts
        return other

    def materialize(self, folder: str | None = None) -> Reconciliation:
        """Store settlements and the ledger as Parquet and read them back.

        Later reports then scan the stored tables (columnar, pruned) instead of
        recomputing the window and joins, and lost executors replay from the
        stored files.  ``folder`` defaults to a new folder under the cluster's
        checkpoint location.
        """
        spark = self.orders.sparkSession
        folder = folder or storage_root(spark, "work", uuid.uuid4().hex)
        for name in ("settlements", "ledger"):
            path = f"{folder}/{name}"
            getattr(self, name).write.mode("overwrite").parquet(path)
            setattr(self, f"_{name}", spark.read.parquet(path))
        return self

    # Reports ---------------------------------------------------------------

    def revenue_bridge(self) -> DataFrame:
        return reports.revenue_bridge(self.ledger, self.payments, self.settlements)

    def revenue_bridge_by_currency(self) -> DataFrame:
        return reports.revenue_bridge_by_currency(self.ledger, self.payments, self.settlements)

    def revenue_by_month(self) -> DataFrame:
        return reports.revenue_by_month(self.ledger, self.refunds)

    def revenue_by_month_currency(self) -> DataFrame:
        return reports.revenue_by_month_currency(self.ledger, self.refunds)

    def payment_attempts_summary(self) -> DataFrame:
        return reports.payment_attempts_summary(self.attempts)

    def relations(self) -> dict[str, DataFrame]:
        """Every relation the declared quality checks look at, by check name."""
        return {
            "orders": self.orders,
            "payments": self.payments,
            "refunds": self.refunds,
            "shipping": self.shipping,
            "settlements": self.settlements,
            "ledger": self.ledger,
            "bridge": self.revenue_bridge(),
            "by_currency": self.revenue_bridge_by_currency(),
            "by_month": self.revenue_by_month(),
            "attempts": self.payment_attempts_summary(),
        }
