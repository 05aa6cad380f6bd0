WITH times AS (
    SELECT 'orders' AS feed, updated_at AS seen, 36 AS warn_hours FROM raw_orders
    UNION SELECT 'payments', attempted_at, 36 FROM raw_payments
    UNION SELECT 'refunds', processed_at, 36 FROM raw_refunds
    UNION SELECT 'shipping', shipped_at, 72 FROM raw_shipping
),
stretches AS (
    SELECT feed, warn_hours, seen AS silent_from, lead(seen) OVER (PARTITION BY feed ORDER BY seen) AS silent_until,
           epoch_us(coalesce(silent_until, TIMESTAMP '2026-01-01')) - epoch_us(seen) AS length
    FROM times WHERE seen < TIMESTAMP '2026-01-01'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY feed ORDER BY length DESC, silent_from) AS place FROM stretches
)
SELECT feed, silent_from, silent_until, length // 1000000 AS silent_seconds,
       CASE WHEN length > (warn_hours * 4 / 3) * 3600000000 THEN 'error'
            WHEN length > warn_hours * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM ranked WHERE length > warn_hours * 3600000000 OR place = 1
