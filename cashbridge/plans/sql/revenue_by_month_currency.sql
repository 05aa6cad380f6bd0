WITH bc_sales AS (
    SELECT currency, date_trunc('month', paid_at)::DATE AS month, sum(payment_amount) AS gross
    FROM ledger WHERE revenue_category = 'recognisable' GROUP BY ALL
),
bc_refund_rows AS (
    SELECT l.currency, f.refund_amount, date_trunc('month', f.refunded_at)::DATE AS booked_month,
           date_trunc('month', l.paid_at)::DATE AS sale_month
    FROM stg_refunds f
    JOIN ledger l ON l.order_id = f.order_id AND l.revenue_category = 'recognisable'
    WHERE f.refund_status = 'completed'
),
bc_booked AS (
    SELECT currency, booked_month AS month, sum(refund_amount) AS booked FROM bc_refund_rows GROUP BY ALL
),
bc_matched AS (
    SELECT currency, sale_month AS month, sum(refund_amount) AS matched FROM bc_refund_rows GROUP BY ALL
),
bc_all AS (
    SELECT coalesce(s.currency, b.currency) AS currency, coalesce(s.month, b.month) AS month,
           coalesce(s.gross, 0) AS g, coalesce(b.booked, 0) AS b, coalesce(m.matched, 0) AS m
    FROM bc_sales s
    FULL OUTER JOIN bc_booked b
      ON s.currency IS NOT DISTINCT FROM b.currency AND s.month IS NOT DISTINCT FROM b.month
    LEFT JOIN bc_matched m
      ON m.currency IS NOT DISTINCT FROM coalesce(s.currency, b.currency)
     AND m.month IS NOT DISTINCT FROM coalesce(s.month, b.month)
)
SELECT currency, month,
       round(CASE WHEN month IS NULL THEN 0 ELSE g END, 2) AS gross_revenue,
       round(CASE WHEN month IS NULL THEN 0 ELSE b END, 2) AS refunds_as_booked,
       round(CASE WHEN month IS NULL THEN 0 ELSE m END, 2) AS refunds_matched_to_sale,
       round(CASE WHEN month IS NULL THEN 0 ELSE g - b END, 2) AS net_as_reported,
       round(CASE WHEN month IS NULL THEN 0 ELSE g - m END, 2) AS net_matched,
       round(CASE WHEN month IS NULL THEN 0 ELSE b - m END, 2) AS distortion
FROM bc_all
