-- uses: revenue_bridge, revenue_bridge_by_currency, revenue_by_month, payment_attempts_summary, unique_key_violations, not_null_violations, accepted_value_violations, orphan_key_violations, bridge_balance_check, order_timestamp_check
WITH dq_declared AS (
    SELECT * FROM (VALUES
        ('unique', 'orders', 'order_id', 'error'),
        ('unique', 'payments', 'payment_id', 'error'),
        ('unique', 'refunds', 'refund_id', 'error'),
        ('unique', 'shipping', 'shipment_id', 'error'),
        ('unique', 'shipping', 'order_id', 'error'),
        ('unique', 'settlements', 'order_id', 'error'),
        ('unique', 'settlements', 'payment_id', 'error'),
        ('unique', 'ledger', 'order_id', 'error'),
        ('unique', 'bridge', 'step', 'error'),
        ('unique', 'by_currency', 'currency', 'error'),
        ('unique', 'by_month', 'month', 'error'),
        ('unique', 'attempts', 'attempt_outcome', 'error'),
        ('not_null', 'orders', 'order_id', 'error'),
        ('not_null', 'orders', 'order_amount', 'error'),
        ('not_null', 'payments', 'payment_id', 'error'),
        ('not_null', 'payments', 'order_id', 'error'),
        ('not_null', 'refunds', 'refund_id', 'error'),
        ('not_null', 'refunds', 'order_id', 'error'),
        ('not_null', 'refunds', 'refund_amount', 'error'),
        ('not_null', 'shipping', 'shipment_id', 'error'),
        ('not_null', 'shipping', 'order_id', 'error'),
        ('not_null', 'settlements', 'order_id', 'error'),
        ('not_null', 'settlements', 'payment_id', 'error'),
        ('not_null', 'ledger', 'order_id', 'error'),
        ('not_null', 'ledger', 'recognised_revenue', 'error'),
        ('not_null', 'bridge', 'step', 'error'),
        ('not_null', 'bridge', 'line_item', 'error'),
        ('not_null', 'bridge', 'amount', 'error'),
        ('not_null', 'by_currency', 'currency', 'error'),
        ('not_null', 'by_currency', 'gateway_total', 'error'),
        ('not_null', 'by_currency', 'defensible_revenue', 'error'),
        ('not_null', 'by_month', 'month', 'error'),
        ('not_null', 'attempts', 'attempt_outcome', 'error'),
        ('accepted_values', 'orders', 'order_status', 'error'),
        ('accepted_values', 'orders', 'currency', 'error'),
        ('accepted_values', 'payments', 'payment_status', 'error'),
        ('accepted_values', 'ledger', 'revenue_category', 'error'),
        ('relationships', 'payments', 'order_id', 'error'),
        ('relationships', 'refunds', 'order_id', 'error'),
        ('bridge_balances', 'bridge', NULL, 'error'),
        ('order_timestamps', 'orders', NULL, 'warn')
    ) t(check_type, relation, column_name, severity)
),
dq_found AS (
    SELECT 'unique' AS check_type, relation, column_name, count(*) AS failures
    FROM rpt_unique_key_violations GROUP BY relation, column_name
    UNION ALL SELECT 'not_null', relation, column_name, null_rows FROM rpt_not_null_violations
    UNION ALL SELECT 'accepted_values', relation, column_name, count(*)
    FROM rpt_accepted_value_violations GROUP BY relation, column_name
    UNION ALL SELECT 'relationships', relation, 'order_id', count(*) FROM rpt_orphan_key_violations GROUP BY relation
    UNION ALL SELECT 'bridge_balances', 'bridge', NULL, count(*) FROM rpt_bridge_balance_check
    UNION ALL SELECT 'order_timestamps', 'orders', NULL, count(*) FROM rpt_order_timestamp_check
)
SELECT d.check_type, d.relation, d.column_name,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures, d.severity,
       CASE WHEN coalesce(f.failures, 0) = 0 THEN 'pass'
            WHEN d.severity = 'warn' THEN 'warn'
            ELSE 'fail' END AS status
FROM dq_declared d
LEFT JOIN dq_found f
  ON d.check_type = f.check_type AND d.relation = f.relation
 AND d.column_name IS NOT DISTINCT FROM f.column_name
