"""The nightly build: raw feeds in, settlements, ledger and four reports out.

Steps, each a Spark job:

1. Read the four raw feeds against their declared schemas (never modified,
   no row dropped for breaking a constraint; the quality checks report those).
2. Stage them and expose staged feeds and settlements as temporary views.
3. Write settlements, then build the ledger from the *stored* settlements and
   write it; the four reports then read the stored ledger.  Each write cuts
   the lineage, so a lost executor replays one step, not the whole chain.
4. Commit the run.  Readers switch to the new tables only at the commit, so
   a failed run leaves the previous tables readable, and a rerun on
   unchanged feeds produces identical contents.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cashbridge.plans.build import Reconciliation
from cashbridge.sources.feeds import read_raw_feeds
from cashbridge.sources.sinks import TableStore, new_run_id, publish_view

REPORT_TABLES = [
    "revenue_bridge",
    "revenue_bridge_by_currency",
    "revenue_by_month",
    "payment_attempts_summary",
]


def reconcile_revenue_run(
    spark: SparkSession, location: str, store_root: str, run_id: str | None = None
) -> DataFrame:
    """Run the nightly build over the feeds at ``location``; return the stored ledger."""
    recon = Reconciliation.from_raw(read_raw_feeds(spark, location))
    for name, df in {
        "stg_orders": recon.orders,
        "stg_payments": recon.payments,
        "stg_refunds": recon.refunds,
        "stg_shipping": recon.shipping,
        "settlements": recon.settlements,
    }.items():
        publish_view(df, name)

    store = TableStore(spark, store_root)
    run_id = run_id or new_run_id()

    stored_settlements = spark.read.parquet(store.write(run_id, "settlements", recon.settlements))
    recon._settlements = stored_settlements
    stored_ledger = spark.read.parquet(store.write(run_id, "ledger", recon.ledger))
    recon._ledger = stored_ledger

    # The four reports read the stored settlements and ledger (and the staged
    # feeds) and do not depend on each other: they are submitted together so
    # their small jobs share the cluster.
    with ThreadPoolExecutor(max_workers=len(REPORT_TABLES)) as pool:
        futures = [
            pool.submit(store.write, run_id, table, getattr(recon, table)()) for table in REPORT_TABLES
        ]
        for future in futures:
            future.result()
    store.commit(run_id)
    return store.read("ledger")
