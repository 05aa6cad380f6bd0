WITH rt AS (
    SELECT f.refund_amount, f.refunded_at, l.paid_at, l.revenue_category
    FROM stg_refunds f
    JOIN ledger l ON l.order_id = f.order_id
    WHERE f.refund_status = 'completed' AND l.paid_at IS NOT NULL
)
SELECT count(*) AS refunds,
       count(*) FILTER (WHERE date_trunc('month', refunded_at) > date_trunc('month', paid_at)) AS later_month,
       CAST(count(*) FILTER (WHERE date_trunc('month', refunded_at) > date_trunc('month', paid_at)) AS DOUBLE) / nullif(count(*), 0) AS later_month_share,
       CAST(round(sum(CASE WHEN revenue_category = 'recognisable' AND CAST(paid_at AS DATE) <= DATE '2025-12-31'
                          AND CAST(refunded_at AS DATE) > DATE '2025-12-31' THEN refund_amount ELSE 0 END), 2) AS DECIMAL(38, 2)) AS after_close_amount
FROM rt
