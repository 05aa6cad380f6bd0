"""Estimates against exact answers, the audit sample's laws, and model quality on held-out data."""

import datetime as dt
import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cashbridge.functions.columns import month_start
from cashbridge.operators.sampling import audit_sample_orders
from cashbridge.plans import estimates, models
from cashbridge.plans.build import Reconciliation
from tests.conftest import data_folder
from tests.fixture import fixture_feeds


def test_distinct_customers_within_tolerance(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    est = {x["month"]: x for x in estimates.approx_distinct_customers_by_month(r.orders).collect()}
    exact = (
        r.orders.where(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
        .groupBy(month_start("ordered_at").alias("month"))
        .agg(F.count_distinct("customer_id").alias("n"), F.count(F.lit(1)).alias("rows"))
        .collect()
    )
    assert len(est) == len(exact)
    for row in exact:
        got = est[row["month"]]
        assert abs(got["customers"] - row["n"]) <= 0.05 * row["n"]
        assert got["order_rows"] == row["rows"]


def _rank_ok(values, v, q, eps=0.0):
    """v's rank among ``values`` lies within (q +- 0.01) n; eps absorbs float noise."""
    n = len(values)
    below = sum(1 for x in values if float(x) < float(v) - eps)
    at_most = sum(1 for x in values if float(x) <= float(v) + eps)
    lo, hi = (q - 0.01) * n, (q + 0.01) * n
    return at_most >= lo and below <= hi


def test_order_value_quantiles_have_valid_ranks(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    values = {}
    for row in r.orders.where(F.col("order_amount").isNotNull()).select("currency", "order_amount").collect():
        values.setdefault(row["currency"], []).append(row["order_amount"])
    result = estimates.approx_order_value_quantiles(r.orders).collect()
    assert len(result) == 4 * len(values)
    for row in result:
        vals = values[row["currency"]]
        assert row["orders"] == len(vals)
        assert _rank_ok(vals, row["order_amount"], row["quantile"])


def test_refund_lag_quantiles_have_valid_ranks(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.001"))
    result = estimates.approx_refund_lag_quantiles(r.ledger, r.refunds).collect()
    done = r.refunds.where("refund_status = 'completed' AND refunded_at IS NOT NULL").select("order_id", "refunded_at")
    paid = r.ledger.where("paid_at IS NOT NULL").select("order_id", "currency", "paid_at")
    lags = {}
    for row in done.join(paid, "order_id").collect():
        lag = (row["refunded_at"] - row["paid_at"]).total_seconds() / 86400
        lags.setdefault(row["currency"], []).append(lag)
    assert {x["currency"] for x in result} == set(lags)
    for row in result:
        assert _rank_ok(lags[row["currency"]], row["lag_days"], row["quantile"], eps=1e-6)


def test_heavy_hitters_are_exact(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    total = r.payments.count()
    counts = r.payments.where("order_id IS NOT NULL").groupBy("order_id").count().collect()
    expected = {c["order_id"] for c in counts if c["count"] > 0.01 * total}
    got = {x["order_id"]: x for x in estimates.heavy_hitter_attempt_orders(r.payments).collect()}
    assert set(got) == expected and expected
    for c in counts:
        if c["order_id"] in got:
            assert got[c["order_id"]]["attempts"] == c["count"]


def test_audit_sample_laws(spark):
    r = Reconciliation.from_location(spark, data_folder("odd"))
    sample = audit_sample_orders(r.ledger, k=20, seed=3)
    got = sample.collect()
    per_cat = {}
    for row in got:
        per_cat[row["revenue_category"]] = per_cat.get(row["revenue_category"], 0) + 1
    sizes = {
        x["revenue_category"]: x["n"]
        for x in r.ledger.groupBy("revenue_category").agg(F.count_distinct("order_id").alias("n")).collect()
    }
    assert per_cat == {c: min(20, n) for c, n in sizes.items()}
    assert sample.join(r.ledger.select("order_id"), "order_id", "left_anti").count() == 0
    assert sorted(map(repr, audit_sample_orders(r.ledger, k=20, seed=3).collect())) == sorted(map(repr, got))
    other = {x["order_id"] for x in audit_sample_orders(r.ledger, k=20, seed=4).collect()}
    assert other != {x["order_id"] for x in got}


def test_models_beat_baselines_on_held_out_data(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    scored = models.refund_propensity_model(r.orders, r.payments, r.settlements, r.shipping, r.refunds)
    labels = r.refunds.where("refund_status = 'completed'").select("order_id").distinct().withColumn("label", F.lit(1.0))
    joined = scored.join(labels, "order_id", "left").fillna({"label": 0.0})
    assert joined.where("refund_probability < 0 OR refund_probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="refund_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.6

    fail = models.payment_failure_model(r.payments)
    truth = r.payments.dropDuplicates(["payment_id"]).select(
        "payment_id", (F.col("payment_status") == "failed").cast("double").alias("label")
    )
    joined = fail.join(truth, "payment_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.6
    train = r.payments.where("payment_status IN ('failed', 'succeeded') AND attempted_at < '2025-07-01'")
    rate = train.dropDuplicates(["payment_id"]).agg(F.avg((F.col("payment_status") == "failed").cast("double"))).first()[0]
    p = F.greatest(F.least(F.col("failure_probability"), F.lit(1 - 1e-12)), F.lit(1e-12))
    loss = joined.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    base = joined.agg(
        F.avg(-(F.col("label") * F.lit(math.log(rate)) + (1 - F.col("label")) * F.lit(math.log(1 - rate))))
    ).first()[0]
    assert loss <= base


def test_features_are_built_once_and_not_again_for_scoring(spark):
    scored = models.payment_failure_model(Reconciliation.from_raw(fixture_feeds(spark)).payments, "2025-01-20")
    assert "Exchange" not in scored._jdf.queryExecution().executedPlan().toString()


def test_training_deals_out_rows_by_their_number(spark, monkeypatch):
    class Recorder:
        def fit(self, rows):
            self.sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]

    monkeypatch.setattr(models, "ROWS_PER_TASK", 100)
    train = spark.range(0, 5000, 1, 1).select("id", F.lit(1.0).alias("label"), F.lit("a").alias("kind"), F.rand(1).alias("x"))
    models._fit(train, "id", ["kind"], ["x"], recorder := Recorder())
    assert sum(recorder.sizes) == 5000 and max(recorder.sizes) < 200


def test_cash_anomalies_flag_an_injected_spike(spark):
    r = Reconciliation.from_location(spark, data_folder("sf0.01"))
    spike = r.settlements.where("processed_at IS NOT NULL AND currency = 'USD'").limit(1).select(
        F.lit(-1).cast("bigint").alias("payment_id"), F.lit(-1).cast("bigint").alias("order_id"),
        F.lit("1000000.00").cast("decimal(18,2)").alias("payment_amount"), F.lit("USD").alias("currency"),
        F.lit("card").alias("payment_method"), F.lit(None).cast("decimal(18,2)").alias("gateway_fee"),
        F.lit("2025-06-18 12:00:00").cast("timestamp_ntz").alias("attempted_at"),
        F.lit("2025-06-18 12:00:00").cast("timestamp_ntz").alias("processed_at"),
    )
    flagged = models.gateway_cash_anomalies(r.settlements.unionByName(spike)).where("is_anomaly")
    days = {(x["currency"], str(x["day"])) for x in flagged.collect()}
    assert ("USD", "2025-06-18") in days


def test_cash_anomalies_after_steady_and_empty_stretches_and_in_a_yearly_rush(spark):
    start = dt.datetime(2022, 1, 1, 12)
    at = lambda day: start + dt.timedelta(days=day)
    # Made-up cash: a steady shop with a fourfold December, and one currency that is unknown and mostly silent.
    steady = [(at(d), "USD", 400 if at(d).month == 12 else 100) for d in range(720)]
    steady[250] = (at(250), "USD", 180)
    silent = [(at(0), None, 10), (at(300), None, 900), (at(420), None, 1)]
    rows = spark.createDataFrame(steady + silent, "processed_at timestamp_ntz, currency string, payment_amount int")
    found = models.gateway_cash_anomalies(rows.withColumn("payment_amount", F.col("payment_amount").cast("decimal(18,2)")))
    flagged = {(r.currency, r.day) for r in found.where("is_anomaly").collect()}
    assert ("USD", at(250).date()) in flagged and (None, at(300).date()) in flagged
    assert (None, at(420).date()) not in flagged
    rush = lambda year: sum(c == "USD" and (d.year, d.month) == (year, 12) for c, d in flagged)
    assert rush(2022) > 2 * rush(2023)
