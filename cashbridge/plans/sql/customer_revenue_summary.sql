SELECT customer_id,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT CASE WHEN payment_amount IS NOT NULL THEN order_id END) AS charged_orders,
       CAST(sum(coalesce(payment_amount, 0)) AS DECIMAL(38, 2)) AS cash_collected,
       CAST(sum(coalesce(refund_amount, 0)) AS DECIMAL(38, 2)) AS refunded,
       CAST(sum(coalesce(recognised_revenue, 0)) AS DECIMAL(38, 2)) AS recognised
FROM ledger GROUP BY customer_id
