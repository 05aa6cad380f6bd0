WITH strict_policy AS (
    SELECT *,
           CASE
               WHEN payment_amount IS NULL THEN 'never_charged'
               WHEN order_status = 'cancelled' THEN 'cancelled_but_charged'
               WHEN order_status = 'placed' THEN 'placed_but_charged'
               WHEN shipped_at IS NULL THEN 'charged_not_shipped'
               ELSE 'recognisable'
           END AS strict_category
    FROM facts
)
SELECT 'either_date' AS policy, revenue_category, count(*) AS orders,
       CAST(sum(coalesce(payment_amount, 0)) AS DECIMAL(38, 2)) AS cash_collected,
       CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS refunded,
       CAST(sum(recognised_revenue) AS DECIMAL(38, 2)) AS recognised
FROM ledger GROUP BY revenue_category
UNION ALL
SELECT 'ship_date_required', strict_category, count(*),
       CAST(sum(coalesce(payment_amount, 0)) AS DECIMAL(38, 2)),
       CAST(sum(refund_amount) AS DECIMAL(38, 2)),
       CAST(sum(CASE WHEN strict_category = 'recognisable' THEN payment_amount - refund_amount ELSE 0 END) AS DECIMAL(38, 2))
FROM strict_policy GROUP BY strict_category
