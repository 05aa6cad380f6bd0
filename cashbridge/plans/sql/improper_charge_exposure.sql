WITH ic AS (
    SELECT order_status,
           count(*) AS orders,
           count(payment_amount) AS charged_orders,
           sum(payment_amount) AS cash_charged,
           sum(CASE WHEN payment_amount IS NOT NULL THEN refund_amount ELSE 0 END) AS cash_returned,
           sum(CASE WHEN payment_amount IS NOT NULL THEN coalesce(gateway_fee, 0) ELSE 0 END) AS fees_lost
    FROM ledger WHERE order_status IN ('cancelled', 'placed')
    GROUP BY order_status
)
SELECT order_status, orders, charged_orders,
       CAST(charged_orders AS DOUBLE) / nullif(orders, 0) AS charged_share,
       CAST(round(cash_charged, 2) AS DECIMAL(38, 2)) AS cash_charged,
       CAST(round(cash_returned, 2) AS DECIMAL(38, 2)) AS cash_returned,
       CAST(cash_returned AS DOUBLE) / nullif(CAST(cash_charged AS DOUBLE), 0) AS returned_share,
       CAST(round(cash_charged - cash_returned, 2) AS DECIMAL(38, 2)) AS never_returned,
       CAST(round(fees_lost, 2) AS DECIMAL(38, 2)) AS fees_lost
FROM ic
