-- uses: revenue_bridge, revenue_bridge_by_currency, revenue_by_month
WITH inv AS (
    SELECT 'never_charged_split' AS check_name,
           CAST((SELECT count(*) FROM ledger WHERE revenue_category = 'never_charged') AS DECIMAL(38, 2)) AS left_value,
           CAST((SELECT count(*) FROM attempts WHERE attempt_outcome IN ('no_payment_attempted', 'all_attempts_failed')) AS DECIMAL(38, 2)) AS right_value
    UNION ALL
    SELECT 'currencies_sum_to_total',
           CAST((SELECT sum(defensible_revenue) FROM rpt_revenue_bridge_by_currency) AS DECIMAL(38, 2)),
           CAST((SELECT max(amount) FROM rpt_revenue_bridge WHERE step = 7) AS DECIMAL(38, 2))
    UNION ALL
    SELECT 'distortion_nets_to_zero',
           CAST((SELECT sum(distortion) FROM rpt_revenue_by_month) AS DECIMAL(38, 2)),
           CAST(0 AS DECIMAL(38, 2))
    UNION ALL
    SELECT 'ledger_cash_equals_settled',
           CAST((SELECT sum(payment_amount) FROM ledger) AS DECIMAL(38, 2)),
           CAST((SELECT sum(payment_amount) FROM settlements) AS DECIMAL(38, 2))
)
SELECT check_name, left_value, right_value, left_value IS NOT DISTINCT FROM right_value AS holds FROM inv
