SELECT o.order_status, count(*) AS orders_charged, CAST(sum(p.payment_amount) AS DECIMAL(38, 2)) AS cash_collected
FROM stg_orders o JOIN settlements p ON o.order_id = p.order_id
GROUP BY o.order_status
