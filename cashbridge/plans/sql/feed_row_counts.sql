SELECT 'orders' AS feed, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'payments', count(*) FROM raw_payments
UNION ALL SELECT 'refunds', count(*) FROM raw_refunds
UNION ALL SELECT 'shipping', count(*) FROM raw_shipping
