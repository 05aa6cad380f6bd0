WITH uq_keys AS (
    SELECT 'orders' AS relation, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value FROM stg_orders
    UNION ALL SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR) FROM stg_payments
    UNION ALL SELECT 'refunds', 'refund_id', CAST(refund_id AS VARCHAR) FROM stg_refunds
    UNION ALL SELECT 'shipping', 'shipment_id', CAST(shipment_id AS VARCHAR) FROM stg_shipping
    UNION ALL SELECT 'shipping', 'order_id', CAST(order_id AS VARCHAR) FROM stg_shipping
    UNION ALL SELECT 'settlements', 'order_id', CAST(order_id AS VARCHAR) FROM settlements
    UNION ALL SELECT 'settlements', 'payment_id', CAST(payment_id AS VARCHAR) FROM settlements
    UNION ALL SELECT 'ledger', 'order_id', CAST(order_id AS VARCHAR) FROM ledger
)
SELECT relation, column_name, key_value, count(*) AS occurrences
FROM uq_keys WHERE key_value IS NOT NULL
GROUP BY relation, column_name, key_value
HAVING count(*) > 1
