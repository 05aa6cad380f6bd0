WITH distinct_refunds AS (
    SELECT DISTINCT refund_id, order_id, refund_amount, refund_status FROM stg_refunds
),
due AS (
    SELECT o.order_id, o.customer_id, o.order_status, p.payment_id, p.currency, p.processed_at AS paid_at,
           p.payment_amount AS charged,
           coalesce((SELECT sum(refund_amount) FROM distinct_refunds r
                     WHERE r.order_id = o.order_id AND refund_status = 'completed'), 0) AS returned,
           coalesce((SELECT sum(refund_amount) FROM distinct_refunds r
                     WHERE r.order_id = o.order_id AND refund_status = 'pending'), 0) AS in_progress
    FROM stg_orders o JOIN settlements p ON p.order_id = o.order_id
    WHERE o.order_status IN ('cancelled', 'placed')
)
SELECT *, charged - returned - in_progress AS owed FROM due WHERE charged - returned - in_progress > 0
