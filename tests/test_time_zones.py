"""Zoneless timestamps: no result depends on the session time zone."""

import pytest

from cashbridge import jobs
from tests.conftest import data_folder

TIME_SENSITIVE = [
    "revenue_by_month",
    "order_timestamp_check",
    "retry_sessions",
    "daily_gateway_cash",
    "pending_refund_aging",
    "feed_freshness_run",
    "revenue_restated_usd",
    "refund_cohort_matrix",
]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("name", TIME_SENSITIVE)
def test_same_result_in_a_daylight_saving_zone(spark, name):
    location = data_folder("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows(getattr(jobs, name)(spark, location))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local = rows(getattr(jobs, name)(spark, location))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == local
