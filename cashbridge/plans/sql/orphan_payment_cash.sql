SELECT p.currency, count(*) AS rows,
       count(*) FILTER (WHERE p.order_id IS NULL) AS null_order_rows,
       CAST(sum(p.payment_amount) AS DECIMAL(38, 2)) AS amount
FROM stg_payments p
WHERE p.payment_status = 'succeeded'
  AND (p.order_id IS NULL OR NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id))
GROUP BY p.currency
