WITH pr AS (
    SELECT DISTINCT ON (refund_id) * FROM stg_refunds WHERE refund_status = 'pending'
),
pr_aged AS (
    SELECT *, floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - requested_at) / 86400000000) AS age_days FROM pr
)
SELECT CASE WHEN age_days < 0 THEN 'future'
            WHEN age_days <= 7 THEN '0-7'
            WHEN age_days <= 30 THEN '8-30'
            WHEN age_days <= 90 THEN '31-90'
            ELSE 'over_90' END AS bucket,
       count(*) AS refunds, CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS amount,
       min(requested_at) AS oldest_requested_at
FROM pr_aged GROUP BY 1
