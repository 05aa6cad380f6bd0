SELECT revenue_category, count(*) AS orders,
       CAST(sum(coalesce(payment_amount, 0)) AS DECIMAL(38, 2)) AS cash_collected,
       CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS refunded,
       CAST(sum(recognised_revenue) AS DECIMAL(38, 2)) AS recognised
FROM ledger GROUP BY revenue_category
