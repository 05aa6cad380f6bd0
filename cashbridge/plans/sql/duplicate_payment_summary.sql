WITH dup_orders AS (
    SELECT order_id, count(*) AS n, CAST(sum(payment_amount) * 100 AS HUGEINT) AS cents_total
    FROM stg_payments WHERE payment_status = 'succeeded'
    GROUP BY order_id HAVING count(*) > 1
),
dup_by_n AS (
    SELECT n, count(*) AS orders, sum(cents_total) AS c FROM dup_orders GROUP BY n
),
dup_parts AS (
    SELECT n, orders, ((n - 1) * c) // n AS whole_cents, ((n - 1) * c) % n AS rest FROM dup_by_n
)
SELECT coalesce(sum(orders), 0) AS orders_double_logged,
       coalesce(sum(orders * (n - 1)), 0) AS duplicate_rows,
       CAST(CAST(sum(whole_cents) AS DOUBLE) / 100 + round(sum(CAST(rest AS DOUBLE) / n)) / 100 AS DECIMAL(38, 2)) AS overstated_revenue
FROM dup_parts
