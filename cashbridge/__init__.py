"""Revenue reconciliation for an online shop's order-to-cash flow, on Spark.

* ``cashbridge.sources``   - declared feed schemas, batch and stream reading, staging, sinks
* ``cashbridge.functions`` - shared column expressions (money, months, hours, ratios)
* ``cashbridge.operators`` - settlement ranking, the ledger and recognition policies,
  attempts, retry sessions, rate lookup, sampling
* ``cashbridge.plans``     - reports, diagnostics, findings, quality checks, currency
  restatement, estimates, models, the nightly build, incremental ledger and history
* ``cashbridge.streaming`` - stream-fed settlements, gateway windows, month restatement,
  retry sessions
* ``cashbridge.jobs``      - one ``(spark, location)`` function per job
"""
