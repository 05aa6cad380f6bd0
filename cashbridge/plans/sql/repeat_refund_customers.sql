WITH rr_charged AS (
    SELECT DISTINCT customer_id, order_id FROM ledger
    WHERE customer_id IS NOT NULL AND payment_amount IS NOT NULL
),
rr_refunded AS (
    SELECT order_id, sum(refund_amount) AS amount FROM stg_refunds WHERE refund_status = 'completed' GROUP BY order_id
),
rr_customers AS (
    SELECT c.customer_id, count(*) AS charged_orders, count(r.order_id) AS refunded_orders,
           CAST(sum(r.amount) AS DECIMAL(38, 2)) AS refunded_amount
    FROM rr_charged c LEFT JOIN rr_refunded r ON r.order_id = c.order_id
    GROUP BY c.customer_id
)
SELECT customer_id, charged_orders, refunded_orders, refunded_amount,
       CAST(refunded_orders AS DOUBLE) / charged_orders AS refund_share
FROM rr_customers
WHERE charged_orders >= 3 AND CAST(refunded_orders AS DOUBLE) / charged_orders >= 0.5
