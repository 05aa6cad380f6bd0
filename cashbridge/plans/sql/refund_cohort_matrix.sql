WITH rc_sales AS (
    SELECT * FROM ledger WHERE revenue_category = 'recognisable' AND paid_at IS NOT NULL
),
rc_cells AS (
    SELECT date_trunc('month', s.paid_at)::DATE AS sale_month,
           CAST((year(f.refunded_at) * 12 + month(f.refunded_at)) - (year(s.paid_at) * 12 + month(s.paid_at)) AS INTEGER) AS months_after,
           count(*) AS refunds, CAST(sum(f.refund_amount) AS DECIMAL(38, 2)) AS amount
    FROM stg_refunds f JOIN rc_sales s ON s.order_id = f.order_id
    WHERE f.refund_status = 'completed' AND f.refunded_at IS NOT NULL
    GROUP BY 1, 2
),
rc_gross AS (
    SELECT date_trunc('month', paid_at)::DATE AS sale_month, CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS cohort_gross
    FROM rc_sales GROUP BY 1
)
SELECT c.sale_month, c.months_after, c.refunds, c.amount, g.cohort_gross
FROM rc_cells c LEFT JOIN rc_gross g ON c.sale_month = g.sale_month
