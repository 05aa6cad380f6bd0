WITH paid AS (
    SELECT o.* FROM stg_orders o WHERE o.order_id IN (SELECT order_id FROM settlements)
),
failed AS (
    SELECT o.* FROM stg_orders o
    WHERE o.order_id IN (SELECT order_id FROM attempts WHERE attempt_outcome = 'all_attempts_failed')
)
SELECT f.order_id, f.customer_id, f.currency, f.order_amount, f.ordered_at, p.order_id AS next_order_id,
       p.order_amount AS next_order_amount, p.ordered_at AS next_ordered_at,
       CAST(floor(epoch(p.ordered_at - f.ordered_at) / 3600) AS BIGINT) AS hours_between
FROM failed f
LEFT JOIN paid p ON p.customer_id = f.customer_id AND p.ordered_at > f.ordered_at
QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY p.ordered_at NULLS LAST, p.order_id) = 1
