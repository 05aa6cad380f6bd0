WITH hh AS (
    SELECT order_id, count(*) AS attempts FROM stg_payments WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, attempts, CAST(attempts AS DOUBLE) / (SELECT count(*) FROM stg_payments) AS share
FROM hh WHERE attempts > 0.01 * (SELECT count(*) FROM stg_payments)
