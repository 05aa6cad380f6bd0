SELECT o.order_status, count(*) AS orders,
       round(sum(p.payment_amount), 2) AS charged,
       round(sum(coalesce(r.refund_amount, 0)), 2) AS refunded,
       round(sum(p.payment_amount) - sum(coalesce(r.refund_amount, 0)), 2) AS still_held
FROM stg_orders o
JOIN settlements p ON o.order_id = p.order_id
LEFT JOIN refund_totals r ON o.order_id = r.order_id
GROUP BY o.order_status
