WITH av AS (
    SELECT 'orders' AS relation, 'order_status' AS column_name, order_status AS bad_value
    FROM stg_orders WHERE order_status NOT IN ('completed', 'confirmed', 'cancelled', 'placed')
    UNION ALL SELECT 'orders', 'currency', currency FROM stg_orders WHERE currency NOT IN ('USD', 'GBP', 'EUR')
    UNION ALL SELECT 'payments', 'payment_status', payment_status FROM stg_payments WHERE payment_status NOT IN ('succeeded', 'failed')
    UNION ALL SELECT 'ledger', 'revenue_category', revenue_category FROM ledger
        WHERE revenue_category NOT IN ('never_charged', 'cancelled_but_charged', 'placed_but_charged', 'charged_not_shipped', 'recognisable')
)
SELECT relation, column_name, bad_value, count(*) AS occurrences
FROM av WHERE bad_value IS NOT NULL
GROUP BY relation, column_name, bad_value
