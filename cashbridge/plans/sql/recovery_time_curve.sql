WITH seen AS (
    SELECT DISTINCT payment_id, order_id, payment_status, payment_method, attempted_at FROM stg_payments
    WHERE order_id IS NOT NULL AND attempted_at < TIMESTAMP '2026-01-01'
),
first_failed AS (
    SELECT * FROM seen WHERE payment_status = 'failed'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY attempted_at, payment_id) = 1
),
spells AS (
    SELECT f.payment_method, p.at IS NOT NULL AS paid,
           epoch_us(coalesce(p.at, TIMESTAMP '2026-01-01')) - epoch_us(f.attempted_at) AS watched
    FROM first_failed f
    LEFT JOIN (SELECT order_id, min(attempted_at) AS at FROM seen WHERE payment_status = 'succeeded' GROUP BY order_id) p
      ON f.order_id = p.order_id
    WHERE p.at IS NULL OR f.attempted_at < p.at
),
times AS (
    SELECT payment_method, watched, count(*) FILTER (paid) AS d,
           sum(count(*)) OVER (PARTITION BY payment_method ORDER BY watched DESC) AS n
    FROM spells GROUP BY payment_method, watched
)
SELECT m.payment_method, hours, m.orders,
       (SELECT coalesce(sum(d), 0)::BIGINT FROM times t WHERE t.payment_method = m.payment_method AND watched <= hours * 3600000000) AS paid,
       (SELECT coalesce(product(1 - d / n), 1) FROM times t
        WHERE t.payment_method = m.payment_method AND watched <= hours * 3600000000 AND d > 0) AS still_unpaid
FROM (SELECT payment_method, count(*) AS orders FROM spells GROUP BY payment_method) m
CROSS JOIN (VALUES (0.25::DOUBLE), (1), (6), (24), (168), (720)) h(hours)
