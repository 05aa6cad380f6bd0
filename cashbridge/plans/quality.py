"""Data-quality checks on feeds and built relations.

A check is a query whose rows are violations.  The declared checks are data:
each kind (unique, not-null, accepted values, relationships) is evaluated for
all its declarations at once.  Every checked relation is scanned once per kind
(its checked columns are turned into rows with ``inline``), and all unique
and accepted-value checks share a single aggregate, so a run costs a few
shuffles however many checks are declared.  Repeated keys are combined
map-side before the shuffle, so a hot key does not overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashbridge.functions.columns import MONEY_TOTAL, seconds_between
from cashbridge.operators.ledger import VERDICTS
from cashbridge.plans.diagnostics import order_timestamp_check
from cashbridge.sources.feeds import RawFeeds

# Declared uniqueness checks: (relation, column).
UNIQUE_CHECKS = [
    ("orders", "order_id"),
    ("payments", "payment_id"),
    ("refunds", "refund_id"),
    ("shipping", "shipment_id"),
    ("shipping", "order_id"),
    ("settlements", "order_id"),
    ("settlements", "payment_id"),
    ("ledger", "order_id"),
    ("bridge", "step"),
    ("by_currency", "currency"),
    ("by_month", "month"),
    ("attempts", "attempt_outcome"),
]

# Declared not-null checks: (relation, column).
NOT_NULL_CHECKS = [
    ("orders", "order_id"),
    ("orders", "order_amount"),
    ("payments", "payment_id"),
    ("payments", "order_id"),
    ("refunds", "refund_id"),
    ("refunds", "order_id"),
    ("refunds", "refund_amount"),
    ("shipping", "shipment_id"),
    ("shipping", "order_id"),
    ("settlements", "order_id"),
    ("settlements", "payment_id"),
    ("ledger", "order_id"),
    ("ledger", "recognised_revenue"),
    ("bridge", "step"),
    ("bridge", "line_item"),
    ("bridge", "amount"),
    ("by_currency", "currency"),
    ("by_currency", "gateway_total"),
    ("by_currency", "defensible_revenue"),
    ("by_month", "month"),
    ("attempts", "attempt_outcome"),
]

# Declared accepted values: (relation, column, allowed values).
ACCEPTED_VALUES = [
    ("orders", "order_status", ["completed", "confirmed", "cancelled", "placed"]),
    ("orders", "currency", ["USD", "GBP", "EUR"]),
    ("payments", "payment_status", ["succeeded", "failed"]),
    ("ledger", "revenue_category", VERDICTS),
]

# Declared relationships: (child relation, child key, child id column, parent relation, parent key).
RELATIONSHIPS = [
    ("payments", "order_id", "payment_id", "orders", "order_id"),
    ("refunds", "order_id", "refund_id", "orders", "order_id"),
]


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _checked_relations(*declarations) -> list[str]:
    seen: list[str] = []
    for checks in declarations:
        for check in checks:
            if check[0] not in seen:
                seen.append(check[0])
    return seen


def row_check_findings(
    relations: dict[str, DataFrame],
    unique=UNIQUE_CHECKS,
    not_null=NOT_NULL_CHECKS,
    accepted=ACCEPTED_VALUES,
) -> DataFrame:
    """All row-level findings of the declared checks, counted, in one aggregate.

    Each relation is scanned once: every row emits one record per unique column
    (its non-NULL value), per accepted-value column holding a value outside the
    list, and per not-null column that is NULL.  A record is the check's
    position in the declarations and the value, whole numbers as such and
    others as text; names and text are added to the counted findings only.
    Values that occur once in a unique column are no finding.
    """
    declared = (
        [("unique", r, c, None) for r, c in unique]
        + [("accepted_values", r, c, allowed) for r, c, allowed in accepted]
        + [("not_null", r, c, None) for r, c in not_null]
    )
    parts = []
    for relation in _checked_relations(unique, not_null, accepted):
        types = dict(relations[relation].dtypes)
        records = []
        for at, (kind, rel, column, allowed) in enumerate(declared):
            if rel != relation:
                continue
            value, whole = F.col(column), types[column] in ("bigint", "int", "smallint", "tinyint")
            found = value.isNull() if kind == "not_null" else value.isNotNull()
            if allowed:
                found = found & ~value.isin(*allowed)
            records.append(F.when(found, F.struct(
                F.lit(at).alias("check"),
                (value if whole else F.lit(None)).cast("bigint").alias("number"),
                (F.lit(None) if whole else value).cast("string").alias("text"),
            )))
        parts.append(relations[relation].select(F.inline(F.filter(F.array(*records), lambda r: r.isNotNull()))))
    counted = _union_all(parts).groupBy("check", "number", "text").agg(F.count(F.lit(1)).alias("occurrences"))

    def declaration(place: int) -> F.Column:
        return F.element_at(F.array(*(F.lit(d[place]) for d in declared)), F.col("check") + 1)

    return counted.where((F.col("check") >= len(unique)) | (F.col("occurrences") > 1)).select(
        declaration(0).alias("check_type"),
        declaration(1).alias("relation"),
        declaration(2).alias("column_name"),
        F.coalesce(F.col("number").cast("string"), "text").alias("value"),
        "occurrences",
    )


def unique_key_violations(relations: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """Every non-NULL key value occurring more than once, per declared check."""
    found = row_check_findings(relations, unique=checks, not_null=[], accepted=[])
    return found.select("relation", "column_name", F.col("value").alias("key_value"), "occurrences")


def not_null_violations(relations: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """NULL count per declared column, zero counts included."""
    found = row_check_findings(relations, unique=[], not_null=checks, accepted=[])
    declared = relations["orders"].sparkSession.createDataFrame(
        [(r, c) for r, c in checks], "relation string, column_name string"
    )
    counts = found.select("relation", "column_name", "occurrences")
    return declared.join(counts, ["relation", "column_name"], "left").select(
        "relation", "column_name", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("null_rows")
    )


def accepted_value_violations(relations: dict[str, DataFrame], checks=ACCEPTED_VALUES) -> DataFrame:
    """Each non-NULL value outside its allowed list, with its count (case-sensitive)."""
    found = row_check_findings(relations, unique=[], not_null=[], accepted=checks)
    return found.select("relation", "column_name", F.col("value").alias("bad_value"), "occurrences")


def orphan_key_violations(relations: dict[str, DataFrame], checks=RELATIONSHIPS) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key (an anti join)."""
    parts = []
    for child, key, child_id, parent, parent_key in checks:
        parents = relations[parent].select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull())
        orphans = (
            relations[child]
            .where(F.col(key).isNotNull())
            .select(F.col(child_id).alias("child_id"), key)
            .join(parents, key, "left_anti")
        )
        parts.append(
            orphans.select(
                F.lit(child).alias("relation"),
                F.col("child_id").cast("bigint").alias("child_id"),
                F.col(key).cast("bigint").alias("order_id"),
            )
        )
    return _union_all(parts)


def bridge_balance_check(bridge: DataFrame, tolerance: float | str = "0.01") -> DataFrame:
    """One row when bridge steps 1-6 miss step 7 by more than ``tolerance``."""
    tol = F.lit(str(tolerance)).cast("decimal(38,6)")
    totals = bridge.agg(
        F.sum(F.when(F.col("step") < 7, F.col("amount")).otherwise(F.lit(0)))
        .cast(MONEY_TOTAL)
        .alias("sum_of_steps"),
        F.max(F.when(F.col("step") == 7, F.col("amount"))).cast(MONEY_TOTAL).alias("stated_total"),
    )
    return totals.where(F.abs(F.col("sum_of_steps") - F.col("stated_total")) > tol)


def invariant_checks(
    ledger: DataFrame,
    settlements: DataFrame,
    attempts: DataFrame,
    bridge: DataFrame,
    by_currency: DataFrame,
    by_month: DataFrame,
) -> DataFrame:
    """Consistency checks across the built reports, one row each."""
    money = MONEY_TOTAL
    never = ledger.agg(
        F.count_if(F.col("revenue_category") == "never_charged").cast(money).alias("l1")
    )
    split = attempts.agg(
        F.count_if(
            F.col("attempt_outcome").isin("no_payment_attempted", "all_attempts_failed")
        ).cast(money).alias("r1")
    )
    currencies = by_currency.agg(F.sum("defensible_revenue").cast(money).alias("l2"))
    step7 = bridge.agg(F.max(F.when(F.col("step") == 7, F.col("amount"))).cast(money).alias("r2"))
    distortion = by_month.agg(F.sum("distortion").cast(money).alias("l3"))
    ledger_cash = ledger.agg(F.sum("payment_amount").cast(money).alias("l4"))
    settled = settlements.agg(F.sum("payment_amount").cast(money).alias("r4"))
    row = (
        never.crossJoin(split)
        .crossJoin(currencies)
        .crossJoin(step7)
        .crossJoin(distortion)
        .crossJoin(ledger_cash)
        .crossJoin(settled)
    )
    pairs = [
        ("never_charged_split", F.col("l1"), F.col("r1")),
        ("currencies_sum_to_total", F.col("l2"), F.col("r2")),
        ("distortion_nets_to_zero", F.col("l3"), F.lit(0).cast(money)),
        ("ledger_cash_equals_settled", F.col("l4"), F.col("r4")),
    ]
    return row.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("check_name"),
                        left.alias("left_value"),
                        right.alias("right_value"),
                        left.eqNullSafe(right).alias("holds"),
                    )
                    for name, left, right in pairs
                ]
            )
        )
    )


def declared_checks(spark: SparkSession) -> DataFrame:
    """The declared check list (41 rows) as a small DataFrame."""
    rows = (
        [("unique", r, c, "error") for r, c in UNIQUE_CHECKS]
        + [("not_null", r, c, "error") for r, c in NOT_NULL_CHECKS]
        + [("accepted_values", r, c, "error") for r, c, _ in ACCEPTED_VALUES]
        + [("relationships", child, key, "error") for child, key, *_ in RELATIONSHIPS]
        + [("bridge_balances", "bridge", None, "error"), ("order_timestamps", "orders", None, "warn")]
    )
    return spark.createDataFrame(
        rows, "check_type string, relation string, column_name string, severity string"
    )


def data_quality_run(relations: dict[str, DataFrame], bridge_tolerance: str = "0.01") -> DataFrame:
    """Evaluate every declared check and report failures, severity and status.

    Unique and accepted-value checks count offending distinct values;
    not-null, relationship and timestamp checks count offending rows; the
    bridge balance counts 0 or 1.  A failing ``warn`` check warns, any other
    failing check fails; all checks are reported even when some fail.
    """
    spark = relations["orders"].sparkSession
    findings = row_check_findings(relations)
    failing = F.when(F.col("check_type") == "not_null", F.col("occurrences")).otherwise(F.lit(1))
    row_checks = findings.groupBy("check_type", "relation", "column_name").agg(
        F.sum(failing).alias("failures")
    )
    orphans = (
        orphan_key_violations(relations)
        .groupBy("relation")
        .agg(F.count(F.lit(1)).alias("failures"))
        .select(
            F.lit("relationships").alias("check_type"),
            "relation",
            F.lit("order_id").alias("column_name"),
            "failures",
        )
    )
    balance = bridge_balance_check(relations["bridge"], bridge_tolerance).agg(
        F.count(F.lit(1)).alias("failures")
    ).select(
        F.lit("bridge_balances").alias("check_type"),
        F.lit("bridge").alias("relation"),
        F.lit(None).cast("string").alias("column_name"),
        "failures",
    )
    skew = order_timestamp_check(relations["orders"]).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("order_timestamps").alias("check_type"),
        F.lit("orders").alias("relation"),
        F.lit(None).cast("string").alias("column_name"),
        "failures",
    )
    found = _union_all(
        [
            d.select("check_type", "relation", "column_name", F.col("failures").cast("bigint"))
            for d in (row_checks, orphans, balance, skew)
        ]
    )
    keys = [
        found["check_type"] == F.col("d.check_type"),
        found["relation"] == F.col("d.relation"),
        found["column_name"].eqNullSafe(F.col("d.column_name")),
    ]
    declared = declared_checks(spark).alias("d")
    joined = declared.join(F.broadcast(found), keys[0] & keys[1] & keys[2], "left")
    failures = F.coalesce(found["failures"], F.lit(0)).cast("bigint")
    status = (
        F.when(failures == 0, "pass")
        .when(F.col("d.severity") == "warn", "warn")
        .otherwise("fail")
    )
    return joined.select(
        F.col("d.check_type").alias("check_type"),
        F.col("d.relation").alias("relation"),
        F.col("d.column_name").alias("column_name"),
        failures.alias("failures"),
        F.col("d.severity").alias("severity"),
        status.alias("status"),
    )


# Feed -> (raw timestamp column, warn after hours, error after hours).
FRESHNESS_RULES = {
    "orders": ("updated_at", 36, 48),
    "payments": ("attempted_at", 36, 48),
    "refunds": ("processed_at", 36, 48),
    "shipping": ("shipped_at", 72, 96),
}


def feed_freshness_run(raw: RawFeeds, as_of: dt.datetime | str, rules=None) -> DataFrame:
    """Newest load timestamp per raw feed, its age at ``as_of``, and pass, warn or error."""
    rules = rules or FRESHNESS_RULES
    as_of_col = F.lit(str(as_of)).cast("timestamp_ntz")
    frames = raw.as_dict()
    parts = []
    for feed, (column, warn_h, error_h) in rules.items():
        parts.append(
            frames[feed]
            .agg(F.max(column).alias("newest_at"))
            .select(
                F.lit(feed).alias("feed"),
                F.lit(column).alias("loaded_at_column"),
                "newest_at",
                F.lit(warn_h).cast("int").alias("warn_after_hours"),
                F.lit(error_h).cast("int").alias("error_after_hours"),
            )
        )
    out = _union_all(parts).withColumn("age_seconds", seconds_between("newest_at", as_of_col))
    age = F.col("age_seconds")
    status = (
        F.when(F.col("newest_at").isNull(), "error")
        .when(age > F.col("error_after_hours").cast("bigint") * 3600, "error")
        .when(age > F.col("warn_after_hours").cast("bigint") * 3600, "warn")
        .otherwise("pass")
    )
    return out.select(
        "feed",
        "loaded_at_column",
        "newest_at",
        "age_seconds",
        "warn_after_hours",
        "error_after_hours",
        status.alias("status"),
    )
