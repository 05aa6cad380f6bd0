WITH bm_sales AS (
    SELECT date_trunc('month', paid_at)::DATE AS month, sum(payment_amount) AS gross
    FROM ledger WHERE revenue_category = 'recognisable' GROUP BY ALL
),
bm_refund_rows AS (
    SELECT f.refund_amount, date_trunc('month', f.refunded_at)::DATE AS booked_month,
           date_trunc('month', l.paid_at)::DATE AS sale_month
    FROM stg_refunds f
    JOIN ledger l ON l.order_id = f.order_id AND l.revenue_category = 'recognisable'
    WHERE f.refund_status = 'completed'
),
bm_booked AS (
    SELECT booked_month AS month, sum(refund_amount) AS booked FROM bm_refund_rows GROUP BY ALL
),
bm_matched AS (
    SELECT sale_month AS month, sum(refund_amount) AS matched FROM bm_refund_rows GROUP BY ALL
),
bm_all AS (
    SELECT coalesce(s.month, b.month) AS month,
           coalesce(s.gross, 0) AS g, coalesce(b.booked, 0) AS b, coalesce(m.matched, 0) AS m
    FROM bm_sales s
    FULL OUTER JOIN bm_booked b ON s.month IS NOT DISTINCT FROM b.month
    LEFT JOIN bm_matched m ON m.month IS NOT DISTINCT FROM coalesce(s.month, b.month)
)
-- An undated sale or refund has no month to fall in: its row shows zeros.
SELECT month,
       round(CASE WHEN month IS NULL THEN 0 ELSE g END, 2) AS gross_revenue,
       round(CASE WHEN month IS NULL THEN 0 ELSE b END, 2) AS refunds_as_booked,
       round(CASE WHEN month IS NULL THEN 0 ELSE m END, 2) AS refunds_matched_to_sale,
       round(CASE WHEN month IS NULL THEN 0 ELSE g - b END, 2) AS net_as_reported,
       round(CASE WHEN month IS NULL THEN 0 ELSE g - m END, 2) AS net_matched,
       round(CASE WHEN month IS NULL THEN 0 ELSE b - m END, 2) AS distortion
FROM bm_all
ORDER BY month NULLS FIRST
