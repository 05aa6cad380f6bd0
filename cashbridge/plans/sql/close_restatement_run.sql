WITH cut AS (SELECT TIMESTAMP '2025-01-01 00:00:00' AS close_time),
kept_then AS (
    SELECT order_id, payment_amount FROM stg_payments, cut
    WHERE payment_status = 'succeeded' AND coalesce(attempted_at < close_time, true) AND coalesce(processed_at < close_time, true)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY processed_at IS NULL, processed_at, payment_id) = 1
),
refunded_then AS (
    SELECT order_id, sum(refund_amount) AS amount FROM stg_refunds, cut
    WHERE refund_status = 'completed' AND coalesce(requested_at < close_time, true) AND coalesce(refunded_at < close_time, true)
    GROUP BY order_id
),
sides AS (
    SELECT l.currency, l.revenue_category AS current_category, l.recognised_revenue AS now_amount,
           CASE WHEN k.payment_amount IS NULL THEN 'never_charged'
                WHEN l.order_status = 'cancelled' THEN 'cancelled_but_charged'
                WHEN l.order_status = 'placed' THEN 'placed_but_charged'
                WHEN coalesce(l.shipped_at >= close_time, true) AND coalesce(l.delivered_at >= close_time, true) THEN 'charged_not_shipped'
                ELSE 'recognisable' END AS closed_category,
           k.payment_amount - coalesce(r.amount, 0) AS then_amount
    FROM ledger l CROSS JOIN cut
    LEFT JOIN kept_then k ON k.order_id = l.order_id
    LEFT JOIN refunded_then r ON r.order_id = l.order_id
    WHERE l.ordered_at < close_time
),
valued AS (
    SELECT *, CASE WHEN closed_category = 'recognisable' THEN then_amount ELSE 0 END AS closed_amount FROM sides
)
SELECT currency, closed_category, current_category, count(*) AS ledger_rows, sum(closed_amount) AS recognised_at_close,
       sum(now_amount) AS recognised_now, sum(now_amount) - sum(closed_amount) AS restated
FROM valued
GROUP BY currency, closed_category, current_category
