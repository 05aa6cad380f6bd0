WITH uf AS (
    SELECT p.payment_method, p.currency, p.order_id, a.order_amount
    FROM stg_payments p JOIN attempts a ON a.order_id = p.order_id
    WHERE a.attempt_outcome = 'all_attempts_failed' AND p.payment_status = 'failed'
),
uf_orders AS (
    SELECT DISTINCT payment_method, currency, order_id, order_amount FROM uf
)
SELECT g.payment_method, g.currency, g.failed_attempts, o.orders, o.order_value
FROM (SELECT payment_method, currency, count(*) AS failed_attempts FROM uf GROUP BY 1, 2) g
JOIN (SELECT payment_method, currency, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_value
      FROM uf_orders GROUP BY 1, 2) o
  ON g.payment_method IS NOT DISTINCT FROM o.payment_method AND g.currency IS NOT DISTINCT FROM o.currency
