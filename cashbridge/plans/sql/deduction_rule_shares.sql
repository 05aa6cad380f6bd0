WITH charged AS (
    SELECT o.currency, p.payment_amount,
           coalesce(o.order_status = 'cancelled', false) AS cancelled,
           coalesce(o.order_status = 'placed', false) AS placed,
           NOT EXISTS (SELECT 1 FROM stg_shipping s
                       WHERE s.order_id = o.order_id AND (s.shipped_at IS NOT NULL OR s.delivered_at IS NOT NULL)) AS not_shipped
    FROM stg_orders o JOIN settlements p ON o.order_id = p.order_id
),
counted AS (
    SELECT *, cancelled::INT + placed::INT + not_shipped::INT AS applying FROM charged
),
applied AS (
    SELECT *, 'cancelled' AS rule FROM counted WHERE cancelled
    UNION ALL SELECT *, 'placed' FROM counted WHERE placed
    UNION ALL SELECT *, 'not_shipped' FROM counted WHERE not_shipped
)
SELECT currency, rule, count(*) AS orders,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS amount_if_first,
       CAST(coalesce(sum(payment_amount) FILTER (applying = 1), 0) AS DECIMAL(38, 2)) AS amount_if_last,
       CAST(round(sum(CAST(payment_amount * CASE applying WHEN 1 THEN 1 ELSE 0.5 END AS DECIMAL(38, 3))), 2) AS DECIMAL(38, 2)) AS fair_share
FROM applied GROUP BY ALL
