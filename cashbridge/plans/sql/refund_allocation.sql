-- Captures and refunds as intervals of running totals; each overlap is an allocation.
WITH repaid AS (
    SELECT refund_id, order_id, refund_amount AS amount,
           sum(refund_amount) OVER (PARTITION BY order_id ORDER BY refunded_at NULLS LAST, refund_id) AS upper
    FROM (SELECT DISTINCT refund_id, order_id, refund_amount, refunded_at FROM stg_refunds
          WHERE refund_status = 'completed' AND refund_amount > 0)
),
captured AS (
    SELECT payment_id, order_id, payment_amount AS amount,
           sum(payment_amount) OVER (PARTITION BY order_id ORDER BY processed_at NULLS LAST, payment_id) AS upper
    FROM (SELECT DISTINCT payment_id, order_id, payment_amount, processed_at FROM stg_payments
          WHERE payment_status = 'succeeded' AND payment_amount > 0 AND order_id IS NOT NULL)
)
SELECT refund_id, payment_id, r.order_id,
       CAST(least(r.upper, c.upper) - greatest(r.upper - r.amount, c.upper - c.amount) AS DECIMAL(38, 2)) AS allocated_amount
FROM repaid r JOIN captured c
  ON r.order_id = c.order_id AND r.upper - r.amount < c.upper AND c.upper - c.amount < r.upper
UNION ALL
SELECT refund_id, NULL, r.order_id,
       CAST(r.upper - greatest(r.upper - r.amount, coalesce(total, 0)) AS DECIMAL(38, 2))
FROM repaid r LEFT JOIN (SELECT order_id, sum(amount) AS total FROM captured GROUP BY order_id) t ON r.order_id = t.order_id
WHERE r.upper > coalesce(total, 0)
