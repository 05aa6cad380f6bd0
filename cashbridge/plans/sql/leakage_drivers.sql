-- The full cube over payment method, month and customer.
WITH leaking AS (
    SELECT o.currency, p.payment_method, CAST(date_trunc('month', p.processed_at) AS DATE) AS month, o.customer_id,
           p.payment_amount AS charged, p.payment_amount - coalesce(l.recognised, 0) AS leakage
    FROM stg_orders o JOIN settlements p ON o.order_id = p.order_id
    LEFT JOIN (SELECT order_id, max(recognised_revenue) AS recognised FROM ledger
               WHERE revenue_category = 'recognisable' GROUP BY order_id) l ON o.order_id = l.order_id
    WHERE o.currency IS NOT NULL
),
usual AS (
    SELECT currency, CAST(sum(leakage) AS DOUBLE) AS all_leakage, CAST(sum(charged) AS DOUBLE) AS all_charged
    FROM leaking GROUP BY currency
),
cube AS (
    SELECT currency, payment_method, month, customer_id, count(*) AS orders, sum(charged) AS charged, sum(leakage) AS leakage,
           grouping(payment_method) AS no_method, grouping(month) AS no_month, grouping(customer_id) AS no_customer
    FROM leaking
    GROUP BY GROUPING SETS ((currency, payment_method), (currency, month), (currency, customer_id),
        (currency, payment_method, month), (currency, payment_method, customer_id), (currency, month, customer_id),
        (currency, payment_method, month, customer_id))
),
rated AS (
    SELECT c.*, c.leakage::DOUBLE - coalesce(c.charged::DOUBLE * all_leakage / nullif(all_charged, 0), 0) AS excess
    FROM cube c JOIN usual u ON c.currency = u.currency
    WHERE orders >= 20 AND (no_method = 1 OR payment_method IS NOT NULL) AND (no_month = 1 OR month IS NOT NULL)
      AND (no_customer = 1 OR customer_id IS NOT NULL)
)
SELECT currency,
       CAST(row_number() OVER (PARTITION BY currency ORDER BY excess DESC, no_method + no_month + no_customer DESC,
            payment_method NULLS LAST, month NULLS LAST, customer_id NULLS LAST) AS INT) AS position,
       payment_method, month, customer_id, orders, CAST(charged AS DECIMAL(38, 2)) AS charged,
       CAST(leakage AS DECIMAL(38, 2)) AS leakage, excess
FROM rated WHERE excess > 0 QUALIFY position <= 20
