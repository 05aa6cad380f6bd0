SELECT 'payments' AS relation, p.payment_id AS child_id, p.order_id
FROM stg_payments p
WHERE p.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)
UNION ALL
SELECT 'refunds', r.refund_id, r.order_id
FROM stg_refunds r
WHERE r.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = r.order_id)
