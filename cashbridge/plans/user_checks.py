"""Data checks that users write themselves: a name, a severity and a query whose rows are violations."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.plans.diagnostics import order_timestamp_check
from cashbridge.plans.operations import negative_revenue_orders
from cashbridge.plans.quality import bridge_balance_check

SEVERITIES = ("error", "warn")


@dataclass(frozen=True)
class UserCheck:
    """``query`` is SQL that names relations in braces, as in ``SELECT * FROM {ledger} WHERE ...``,
    or a function from the relations by name to a DataFrame."""

    name: str
    severity: str
    query: str | Callable[[dict[str, DataFrame]], DataFrame]


DEFAULT_CHECKS = (
    UserCheck("bridge_balances", "error", lambda r: bridge_balance_check(r["bridge"])),
    UserCheck("order_timestamps_sane", "warn", lambda r: order_timestamp_check(r["orders"])),
    UserCheck("refunds_within_payment", "error", lambda r: negative_revenue_orders(r["ledger"])),
    UserCheck("delivery_has_ship_date", "warn",
              "SELECT * FROM {shipping} WHERE delivered_at IS NOT NULL AND shipped_at IS NULL"),
)


def _run_sql(spark: SparkSession, query: str, relations: dict[str, DataFrame]) -> DataFrame:
    """Run ``query`` with the relations it names in braces; all other braces, as in patterns, are text."""
    parts = re.split("({(?:" + "|".join(map(re.escape, relations)) + ")})", query)
    named = {part[1:-1]: relations[part[1:-1]] for part in parts[1::2]}
    if not named:
        return spark.sql(query)
    parts[::2] = [part.replace("{", "{{").replace("}", "}}") for part in parts[::2]]
    return spark.sql("".join(parts), **named)


def _violations(spark: SparkSession, check: UserCheck, relations: dict[str, DataFrame]) -> int:
    if callable(check.query):
        found = check.query(relations)
    else:
        found = _run_sql(spark, check.query, relations)
    # Every column is computed, so that a query that fails on some row doesn't pass as a mere count.
    whole_row = F.length(F.to_json(F.struct("*")))
    return found.agg(F.count(F.lit(1)).alias("n"), F.max(whole_row)).first()["n"]


def run_user_checks(
    spark: SparkSession, relations: dict[str, DataFrame], checks: Sequence[UserCheck] = DEFAULT_CHECKS
) -> DataFrame:
    """Count each check's violations and grade it.

    Rows: ``check_name``, ``severity``, ``failures``, ``status`` (``pass``, or
    ``warn`` or ``fail`` by severity).  A query that cannot run fails with NULL
    failures, its reason is logged, and the others still run.
    """
    names = [c.name for c in checks]
    if len(set(names)) < len(names) or any(c.severity not in SEVERITIES for c in checks):
        raise ValueError(f"checks need different names and a severity out of {SEVERITIES}")
    rows = []
    for check in checks:
        try:
            failures = _violations(spark, check, relations)
        except Exception as error:  # a user's own function may raise anything
            logging.getLogger(__name__).warning("check %s cannot run: %s", check.name, error)
            failures = None
        status = "pass" if failures == 0 else "warn" if failures and check.severity == "warn" else "fail"
        rows.append((check.name, check.severity, failures, status))
    return spark.createDataFrame(rows, "check_name string, severity string, failures bigint, status string")
