SELECT 'orders' AS feed, 'created_at' AS column_name, CAST(year(created_at) AS INTEGER) AS year, count(*) AS row_count FROM raw_orders GROUP BY 3
UNION ALL SELECT 'orders', 'updated_at', CAST(year(updated_at) AS INTEGER), count(*) FROM raw_orders GROUP BY 3
UNION ALL SELECT 'payments', 'attempted_at', CAST(year(attempted_at) AS INTEGER), count(*) FROM raw_payments GROUP BY 3
UNION ALL SELECT 'payments', 'processed_at', CAST(year(processed_at) AS INTEGER), count(*) FROM raw_payments GROUP BY 3
UNION ALL SELECT 'refunds', 'requested_at', CAST(year(requested_at) AS INTEGER), count(*) FROM raw_refunds GROUP BY 3
UNION ALL SELECT 'refunds', 'processed_at', CAST(year(processed_at) AS INTEGER), count(*) FROM raw_refunds GROUP BY 3
UNION ALL SELECT 'shipping', 'shipped_at', CAST(year(shipped_at) AS INTEGER), count(*) FROM raw_shipping GROUP BY 3
UNION ALL SELECT 'shipping', 'delivered_at', CAST(year(delivered_at) AS INTEGER), count(*) FROM raw_shipping GROUP BY 3
