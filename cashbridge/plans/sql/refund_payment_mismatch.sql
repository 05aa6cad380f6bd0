WITH rm AS (
    SELECT DISTINCT ON (refund_id) refund_id, order_id, payment_id, refund_amount
    FROM stg_refunds WHERE refund_status = 'completed' AND payment_id IS NOT NULL
)
SELECT rm.refund_id, rm.order_id, rm.payment_id AS refund_payment_id, s.payment_id AS kept_payment_id, rm.refund_amount
FROM rm LEFT JOIN settlements s ON s.order_id = rm.order_id
WHERE s.payment_id IS NULL OR s.payment_id <> rm.payment_id
