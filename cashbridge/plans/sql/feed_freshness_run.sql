WITH fr AS (
    SELECT 'orders' AS feed, 'updated_at' AS loaded_at_column, max(updated_at) AS newest_at, 36 AS warn_after_hours, 48 AS error_after_hours FROM raw_orders
    UNION ALL SELECT 'payments', 'attempted_at', max(attempted_at), 36, 48 FROM raw_payments
    UNION ALL SELECT 'refunds', 'processed_at', max(processed_at), 36, 48 FROM raw_refunds
    UNION ALL SELECT 'shipping', 'shipped_at', max(shipped_at), 72, 96 FROM raw_shipping
),
aged AS (
    SELECT *, CAST(trunc(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - newest_at) / 1000000) AS BIGINT) AS age_seconds FROM fr
)
SELECT feed, loaded_at_column, newest_at, age_seconds,
       CAST(warn_after_hours AS INTEGER) AS warn_after_hours,
       CAST(error_after_hours AS INTEGER) AS error_after_hours,
       CASE WHEN newest_at IS NULL OR age_seconds > error_after_hours * 3600 THEN 'error'
            WHEN age_seconds > warn_after_hours * 3600 THEN 'warn'
            ELSE 'pass' END AS status
FROM aged
