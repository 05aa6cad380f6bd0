WITH rs_rows AS (
    SELECT order_id, attempted_at, payment_status FROM stg_payments WHERE order_id IS NOT NULL
),
rs_breaks AS (
    SELECT *, CASE WHEN lag(attempted_at) OVER w IS NULL
                     OR attempted_at - lag(attempted_at) OVER w > INTERVAL 30 MINUTE
                   THEN 1 ELSE 0 END AS starts
    FROM rs_rows WINDOW w AS (PARTITION BY order_id ORDER BY attempted_at)
),
rs_numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY attempted_at) AS session_no FROM rs_breaks
)
SELECT order_id, min(attempted_at) AS session_start, max(attempted_at) AS session_end,
       count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       count(*) FILTER (WHERE payment_status = 'succeeded') AS succeeded
FROM rs_numbered GROUP BY order_id, session_no
