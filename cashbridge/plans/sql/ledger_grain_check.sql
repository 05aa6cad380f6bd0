WITH grains AS (
    SELECT 'orders' AS relation, 'order_id' AS key_column, count(*) AS row_count, count(DISTINCT order_id) AS distinct_keys FROM stg_orders
    UNION ALL SELECT 'payments', 'payment_id', count(*), count(DISTINCT payment_id) FROM stg_payments
    UNION ALL SELECT 'refunds', 'refund_id', count(*), count(DISTINCT refund_id) FROM stg_refunds
    UNION ALL SELECT 'shipping', 'shipment_id', count(*), count(DISTINCT shipment_id) FROM stg_shipping
    UNION ALL SELECT 'settlements', 'order_id', count(*), count(DISTINCT order_id) FROM settlements
    UNION ALL SELECT 'ledger', 'order_id', count(*), count(DISTINCT order_id) FROM ledger
)
SELECT relation, key_column, row_count, distinct_keys, row_count > distinct_keys AS fans_out FROM grains
