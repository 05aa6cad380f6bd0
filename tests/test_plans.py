"""Physical plans keep the properties that matter at scale."""

import re

import pytest

from cashbridge import jobs
from tests.conftest import data_folder


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def at_scale(spark):
    """Plan as on large inputs: no feed small enough to broadcast, static plans."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_settlement_limit_runs_before_the_shuffle(at_scale):
    text = plan(jobs.settle_payments(at_scale, data_folder("sf0.001")))
    partial = text.index("WindowGroupLimit [order_id")
    assert "Partial" in text and "Final" in text
    exchange = text.index("Exchange hashpartitioning(order_id")
    # Printed top-down: the final limit is above the exchange, the partial one below it.
    assert text.rfind("Partial") > exchange > partial


ALL_JOBS = [
    "order_revenue_ledger", "revenue_bridge", "revenue_by_month", "data_quality_run",
    "retry_sessions", "customer_revenue_summary", "payment_failure_model",
]


@pytest.mark.parametrize("name", ALL_JOBS)
def test_no_python_in_the_plan(at_scale, name):
    text = plan(getattr(jobs, name)(at_scale, data_folder("sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_ledger_shuffles_only_on_the_order_key(at_scale):
    text = plan(jobs.order_revenue_ledger(at_scale, data_folder("sf0.001")))
    keys = set(re.findall(r"hashpartitioning\((\w+)#", text))
    assert keys == {"order_id"}
    assert "SinglePartition" not in text


def test_bridge_reads_the_ledger_in_one_aggregate(at_scale):
    text = plan(jobs.revenue_bridge(at_scale, data_folder("sf0.001")))
    assert text.count("inline(") == 1
    # Gateway total, kept total and the ledger's inputs - never a scan per step.
    assert text.count("FileScan parquet") < 10


def test_retry_sessions_window_runs_over_buckets(at_scale):
    text = plan(jobs.retry_sessions(at_scale, data_folder("sf0.001")))
    window = text.index("Window [")
    # The rollup into time buckets is an aggregate below the window.
    assert "HashAggregate(keys=[order_id" in text[window:]
