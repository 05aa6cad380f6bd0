"""Ready-to-run jobs: each takes a SparkSession and the folder holding the feeds.

A job reads the raw tables it needs from ``location`` (``raw_orders.parquet``,
``raw_payments.parquet``, ``raw_refunds.parquet``, ``raw_shipping.parquet``
and ``fx_rates.parquet``), builds what it reports on, and returns a lazy
DataFrame.  Jobs that keep state between runs (stored tables, streams) keep it
under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cashbridge.operators import allocation, sampling, second_charges, sessions
from cashbridge.plans import (
    currency,
    deductions,
    diagnostics,
    disputes,
    drift,
    estimates,
    findings,
    followups,
    key_discovery,
    models,
    nightly,
    operations,
    quality,
    recovery,
    reserve,
    user_checks,
)
from cashbridge.operators.charged import charged_orders
from cashbridge.plans.build import Reconciliation
from cashbridge.sources.feeds import (
    FEED_TABLES,
    feed_path,
    read_disputes,
    read_fx_rates,
    read_raw_feeds,
    read_raw_tables,
)
from cashbridge.sources.sinks import publish_table, storage_root
from cashbridge.streaming import gateway
from cashbridge.streaming.restatement import MonthRevenueRestatement
from cashbridge.streaming.silence import FeedSilence
from cashbridge.streaming.sessions import RetrySessionStream
from cashbridge.streaming.settlements import SettlementIngest


# Instant at which time-dependent reports (freshness, ageing, follow-ups) are taken unless the caller names one.
AS_OF = "2026-01-01 00:00:00"


def _recon(spark: SparkSession, location: str) -> Reconciliation:
    return Reconciliation.from_location(spark, location)


# Staging and the ledger -------------------------------------------------------


def stage_orders(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).orders


def stage_payments(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).payments


def stage_refunds(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).refunds


def stage_shipping(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).shipping


def settle_payments(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).settlements


def refunds_per_order(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).refunds_by_order


def order_facts(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).facts


def order_revenue_ledger(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).ledger


def order_attempts(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).attempts


# Reports ----------------------------------------------------------------------


def revenue_bridge(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).revenue_bridge()


def revenue_bridge_by_currency(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).revenue_bridge_by_currency()


def revenue_by_month(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).revenue_by_month()


def revenue_by_month_currency(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).revenue_by_month_currency()


def payment_attempts_summary(spark: SparkSession, location: str) -> DataFrame:
    return _recon(spark, location).payment_attempts_summary()


def feed_row_counts(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.feed_row_counts(read_raw_feeds(spark, location))


# Diagnostics ------------------------------------------------------------------


def timestamp_years(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.timestamp_years(read_raw_feeds(spark, location))


def order_status_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.order_status_breakdown(_recon(spark, location).orders)


def duplicate_payment_summary(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.duplicate_payment_summary(_recon(spark, location).payments)


def dedup_counts(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.dedup_counts(r.payments, r.settlements)


def cash_by_status(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.cash_by_status(r.orders, r.settlements)


def cash_still_held(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.cash_still_held(r.orders, r.settlements, r.refunds_by_order)


def ledger_grain_check(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.ledger_grain_check(
        [
            ("orders", "order_id", r.orders),
            ("payments", "payment_id", r.payments),
            ("refunds", "refund_id", r.refunds),
            ("shipping", "shipment_id", r.shipping),
            ("settlements", "order_id", r.settlements),
            ("ledger", "order_id", r.ledger),
        ]
    )


def shipping_evidence(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.shipping_evidence(r.orders, r.settlements, r.shipping)


def revenue_category_summary(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.revenue_category_summary(_recon(spark, location).ledger)


def compare_policies(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.compare_policies(_recon(spark, location).facts)


def recognised_by_currency(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.recognised_by_currency(_recon(spark, location).ledger)


def order_timestamp_check(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.order_timestamp_check(_recon(spark, location).orders)


def worst_clock_skew(spark: SparkSession, location: str) -> DataFrame:
    return diagnostics.worst_clock_skew(_recon(spark, location).orders)


def data_defect_summary(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return diagnostics.data_defect_summary(r.orders, r.settlements, r.shipping)


# Findings ---------------------------------------------------------------------


def leakage_summary(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return findings.leakage_summary(r.ledger, r.payments, r.settlements)


def improper_charge_exposure(spark: SparkSession, location: str) -> DataFrame:
    return findings.improper_charge_exposure(_recon(spark, location).ledger)


def refund_timing(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return findings.refund_timing(r.ledger, r.refunds)


def fees_on_refunds(spark: SparkSession, location: str) -> DataFrame:
    return findings.fees_on_refunds(_recon(spark, location).ledger)


def payment_recovery(spark: SparkSession, location: str) -> DataFrame:
    return findings.payment_recovery(_recon(spark, location).attempts)


# Quality ----------------------------------------------------------------------


def unique_key_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.unique_key_violations(_recon(spark, location).materialize().relations())


def not_null_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.not_null_violations(_recon(spark, location).materialize().relations())


def accepted_value_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.accepted_value_violations(_recon(spark, location).relations())


def orphan_key_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.orphan_key_violations(_recon(spark, location).relations())


def bridge_balance_check(spark: SparkSession, location: str) -> DataFrame:
    return quality.bridge_balance_check(_recon(spark, location).revenue_bridge())


def invariant_checks(spark: SparkSession, location: str) -> DataFrame:
    """Reads the ledger five ways, so settlements and the ledger are stored first."""
    r = _recon(spark, location).materialize()
    return quality.invariant_checks(
        r.ledger,
        r.settlements,
        r.attempts,
        r.revenue_bridge(),
        r.revenue_bridge_by_currency(),
        r.revenue_by_month(),
    )


def data_quality_run(spark: SparkSession, location: str) -> DataFrame:
    """Build the relations under test once (checkpointed), then run all 41 checks."""
    r = _recon(spark, location).materialize()
    return quality.data_quality_run(r.relations())


def feed_freshness_run(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return quality.feed_freshness_run(read_raw_feeds(spark, location), as_of)


# Operations -------------------------------------------------------------------


def stale_placed_charges(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return operations.stale_placed_charges(_recon(spark, location).ledger, as_of)


def unrecovered_failures_by_method(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.unrecovered_failures_by_method(r.attempts, r.payments)


def customer_revenue_summary(spark: SparkSession, location: str) -> DataFrame:
    return operations.customer_revenue_summary(_recon(spark, location).ledger)


def top_customers_by_overstatement(spark: SparkSession, location: str) -> DataFrame:
    summary = operations.customer_revenue_summary(_recon(spark, location).ledger)
    return operations.top_customers_by_overstatement(summary)


def daily_gateway_cash(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.daily_gateway_cash(r.payments, r.settlements)


def payment_method_summary(spark: SparkSession, location: str) -> DataFrame:
    return operations.payment_method_summary(_recon(spark, location).payments)


def refund_reason_breakdown(spark: SparkSession, location: str) -> DataFrame:
    return operations.refund_reason_breakdown(_recon(spark, location).refunds)


def carrier_performance(spark: SparkSession, location: str) -> DataFrame:
    return operations.carrier_performance(_recon(spark, location).shipping)


def refund_cohort_matrix(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.refund_cohort_matrix(r.ledger, r.refunds)


def currency_mismatch_payments(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.currency_mismatch_payments(r.settlements, r.orders)


def orphan_payment_cash(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.orphan_payment_cash(r.payments, r.orders)


def negative_revenue_orders(spark: SparkSession, location: str) -> DataFrame:
    return operations.negative_revenue_orders(_recon(spark, location).ledger)


def split_payment_orders(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.split_payment_orders(r.payments, r.settlements)


def pending_refund_aging(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return operations.pending_refund_aging(_recon(spark, location).refunds, as_of)


def deferred_cash_rollforward(spark: SparkSession, location: str) -> DataFrame:
    return operations.deferred_cash_rollforward(_recon(spark, location).ledger)


def duplicate_shipment_orders(spark: SparkSession, location: str) -> DataFrame:
    return operations.duplicate_shipment_orders(_recon(spark, location).shipping)


def top_attempt_orders(spark: SparkSession, location: str) -> DataFrame:
    return operations.top_attempt_orders(_recon(spark, location).payments)


def refund_payment_mismatch(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.refund_payment_mismatch(r.refunds, r.settlements)


def retry_sessions(spark: SparkSession, location: str) -> DataFrame:
    return sessions.retry_sessions(_recon(spark, location).payments)


# Stored runs ------------------------------------------------------------------


def _store_for(spark: SparkSession, kind: str, location: str) -> str:
    digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    return storage_root(spark, kind, digest)


def reconcile_revenue_run(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Nightly build into ``store_root`` (by default in the shared checkpoint folder); returns the stored ledger."""
    return nightly.reconcile_revenue_run(spark, location, store_root or _store_for(spark, "nightly", location))


def refunds_due_run(spark: SparkSession, location: str, store_root: str | None = None) -> DataFrame:
    """Store today's list of customers who are owed money, in place of the previous one."""
    r = _recon(spark, location)
    due = followups.refunds_due(r.orders, r.settlements, r.refunds)
    return publish_table(due, store_root or _store_for(spark, "refunds_due", location), "refunds_due")


# Currency restatement ---------------------------------------------------------


def fx_rate_gaps(spark: SparkSession, location: str) -> DataFrame:
    return currency.fx_rate_gaps(_recon(spark, location).payments, read_fx_rates(spark, location))


def revenue_restated_usd(spark: SparkSession, location: str) -> DataFrame:
    return currency.revenue_restated_usd(_recon(spark, location).ledger, read_fx_rates(spark, location))


def bridge_restated_usd(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return currency.bridge_restated_usd(r.ledger, r.payments, r.settlements, read_fx_rates(spark, location))


# Estimates and samples --------------------------------------------------------


def approx_distinct_customers_by_month(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_distinct_customers_by_month(_recon(spark, location).orders)


def approx_refund_lag_quantiles(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return estimates.approx_refund_lag_quantiles(r.ledger, r.refunds)


def approx_order_value_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return estimates.approx_order_value_quantiles(_recon(spark, location).orders)


def heavy_hitter_attempt_orders(spark: SparkSession, location: str) -> DataFrame:
    return estimates.heavy_hitter_attempt_orders(_recon(spark, location).payments)


def audit_sample_orders(spark: SparkSession, location: str) -> DataFrame:
    return sampling.audit_sample_orders(_recon(spark, location).ledger, k=50, seed=7)


# Streams ----------------------------------------------------------------------
# A stream keeps its checkpoint and tables under ``store_root``: a later call with
# the same folder processes only files that are new since.  Without one, each call
# takes a new folder and so processes the whole input.


def _fresh_store(spark: SparkSession, kind: str) -> str:
    return storage_root(spark, kind, uuid.uuid4().hex)


def settlements_stream_ingest(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    ingest = SettlementIngest(spark, store_root or _fresh_store(spark, "settlements_stream"))
    return ingest.run(feed_path(location, "raw_payments"), max_files_per_trigger)


def hourly_gateway_cash_stream(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = store_root or _fresh_store(spark, "hourly_cash_stream")
    return gateway.hourly_gateway_cash_stream(spark, feed_path(location, "raw_payments"), store, max_files_per_trigger)


def failure_rate_sliding_stream(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    store = store_root or _fresh_store(spark, "failure_rate_stream")
    return gateway.failure_rate_sliding_stream(spark, feed_path(location, "raw_payments"), store, max_files_per_trigger)


def month_revenue_stream_restatement(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    locations = {feed: feed_path(location, table) for feed, (table, _) in FEED_TABLES.items()}
    job = MonthRevenueRestatement(spark, store_root or _fresh_store(spark, "month_restatement"))
    return job.run(locations, max_files_per_trigger)


# Models -----------------------------------------------------------------------


def refund_propensity_model(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return models.refund_propensity_model(r.orders, r.payments, r.settlements, r.shipping, r.refunds)


def payment_failure_model(spark: SparkSession, location: str) -> DataFrame:
    return models.payment_failure_model(_recon(spark, location).payments)


def gateway_cash_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return models.gateway_cash_anomalies(_recon(spark, location).settlements)


# Further operational reports ---------------------------------------------------


def refund_reason_by_carrier(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.refund_reason_by_carrier(r.refunds, r.shipping)


def monthly_fee_rate(spark: SparkSession, location: str) -> DataFrame:
    return operations.monthly_fee_rate(_recon(spark, location).settlements)


def repeat_refund_customers(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return operations.repeat_refund_customers(r.ledger, r.refunds)


def retry_sessions_stream(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Retry sessions maintained from raw payments read as a stream."""
    job = RetrySessionStream(spark, store_root or _fresh_store(spark, "retry_sessions_stream"))
    return job.run(feed_path(location, "raw_payments"), max_files_per_trigger)


# Disputes and follow-ups ---------------------------------------------------------


def chargeback_exposure(spark: SparkSession, location: str) -> DataFrame:
    return disputes.chargeback_exposure(_recon(spark, location).payments, read_disputes(spark, location))


def chargebacks_by_verdict(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return disputes.chargebacks_by_verdict(r.ledger, r.payments, read_disputes(spark, location))


def failed_order_reorders(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return followups.failed_order_reorders(r.orders, r.attempts, r.settlements)


def fx_convention_comparison(spark: SparkSession, location: str) -> DataFrame:
    return followups.fx_convention_comparison(_recon(spark, location).ledger, read_fx_rates(spark, location))


def close_restatement_run(spark: SparkSession, location: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    r = _recon(spark, location)
    return followups.close_restatement(r.orders, r.payments, r.refunds, r.shipping, as_of)


def user_checks_run(
    spark: SparkSession, location: str | None, checks=user_checks.DEFAULT_CHECKS, tables: dict[str, str] | None = None
) -> DataFrame:
    """Grade the user's own checks over the feeds in ``location``, or in catalog ``tables`` by feed name."""
    raw = read_raw_tables(spark, tables) if tables else read_raw_feeds(spark, location)
    return user_checks.run_user_checks(spark, Reconciliation.from_raw(raw).materialize().relations(), checks)


# Captures, refunds and deductions ------------------------------------------------


def second_charge_review(spark: SparkSession, location: str) -> DataFrame:
    return second_charges.second_charge_review(_recon(spark, location).payments)


def refund_allocation(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return allocation.refund_allocation(r.payments, r.refunds)


def _charged(r: Reconciliation) -> DataFrame:
    return charged_orders(r.orders, r.settlements, r.shipping)


def deduction_rule_shares(spark: SparkSession, location: str) -> DataFrame:
    return deductions.deduction_rule_shares(_charged(_recon(spark, location)))


def leakage_drivers(spark: SparkSession, location: str, min_orders: int = 20) -> DataFrame:
    r = _recon(spark, location)
    return deductions.leakage_drivers(_charged(r), r.refunds_by_order, min_orders)


def recovery_time_curve(spark: SparkSession, location: str, as_of: str = AS_OF) -> DataFrame:
    return recovery.recovery_time_curve(_recon(spark, location).payments, as_of)


def order_paths(spark: SparkSession, location: str) -> DataFrame:
    r = _recon(spark, location)
    return recovery.order_paths(r.orders, r.payments, r.refunds, r.shipping, read_disputes(spark, location), r.settlements)


def refund_reserve_run(spark: SparkSession, location: str, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    r = _recon(spark, location)
    return reserve.refund_reserve(_charged(r), r.refunds, as_of)


def feed_key_discovery(spark: SparkSession, location: str, max_share: float = 0.02) -> DataFrame:
    feeds = read_raw_feeds(spark, location).as_dict() | {"disputes": read_disputes(spark, location)}
    return key_discovery.feed_key_discovery(spark, feeds, max_share)


# What feeds deliver --------------------------------------------------------------


def feed_drift_run(
    spark: SparkSession, location: str, store_root: str | None = None, first: str | None = None, end: str | None = None
) -> DataFrame:
    """Take in the days from ``first`` to before ``end`` (by default all) and compare all months known so far."""
    profiles = drift.FeedProfiles(spark, store_root or _fresh_store(spark, "feed_profiles"))
    profiles.take_in(read_raw_feeds(spark, location), first, end)
    return profiles.drift()


def feed_silence_stream(
    spark: SparkSession, location: str, store_root: str | None = None, max_files_per_trigger: int | None = None,
    as_of: str = AS_OF,
) -> DataFrame:
    """Follow the four feeds as streams and report their silences at ``as_of``."""
    monitor = FeedSilence(spark, store_root or _fresh_store(spark, "feed_silence_stream"))
    monitor.follow({feed: feed_path(location, table) for feed, (table, _) in FEED_TABLES.items()}, max_files_per_trigger)
    return monitor.silences(as_of)
