-- uses: revenue_bridge, revenue_bridge_by_currency, revenue_by_month, payment_attempts_summary
SELECT 'orders' AS relation, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM stg_orders
UNION ALL SELECT 'orders', 'order_amount', count(*) FILTER (WHERE order_amount IS NULL) FROM stg_orders
UNION ALL SELECT 'payments', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM stg_payments
UNION ALL SELECT 'payments', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_payments
UNION ALL SELECT 'refunds', 'refund_id', count(*) FILTER (WHERE refund_id IS NULL) FROM stg_refunds
UNION ALL SELECT 'refunds', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_refunds
UNION ALL SELECT 'refunds', 'refund_amount', count(*) FILTER (WHERE refund_amount IS NULL) FROM stg_refunds
UNION ALL SELECT 'shipping', 'shipment_id', count(*) FILTER (WHERE shipment_id IS NULL) FROM stg_shipping
UNION ALL SELECT 'shipping', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM stg_shipping
UNION ALL SELECT 'settlements', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM settlements
UNION ALL SELECT 'settlements', 'payment_id', count(*) FILTER (WHERE payment_id IS NULL) FROM settlements
UNION ALL SELECT 'ledger', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM ledger
UNION ALL SELECT 'ledger', 'recognised_revenue', count(*) FILTER (WHERE recognised_revenue IS NULL) FROM ledger
UNION ALL SELECT 'bridge', 'step', count(*) FILTER (WHERE step IS NULL) FROM rpt_revenue_bridge
UNION ALL SELECT 'bridge', 'line_item', count(*) FILTER (WHERE line_item IS NULL) FROM rpt_revenue_bridge
UNION ALL SELECT 'bridge', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM rpt_revenue_bridge
UNION ALL SELECT 'by_currency', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM rpt_revenue_bridge_by_currency
UNION ALL SELECT 'by_currency', 'gateway_total', count(*) FILTER (WHERE gateway_total IS NULL) FROM rpt_revenue_bridge_by_currency
UNION ALL SELECT 'by_currency', 'defensible_revenue', count(*) FILTER (WHERE defensible_revenue IS NULL) FROM rpt_revenue_bridge_by_currency
UNION ALL SELECT 'by_month', 'month', count(*) FILTER (WHERE month IS NULL) FROM rpt_revenue_by_month
UNION ALL SELECT 'attempts', 'attempt_outcome', count(*) FILTER (WHERE attempt_outcome IS NULL) FROM rpt_payment_attempts_summary
