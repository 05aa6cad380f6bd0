-- Each attempt falls in the four one-hour windows starting at its own quarter
-- hour and the three quarter hours before it.
WITH fr_windows AS (
    SELECT p.payment_method, p.payment_status,
           date_trunc('hour', p.attempted_at)
               + INTERVAL 15 MINUTE * (minute(p.attempted_at) // 15)
               - INTERVAL 15 MINUTE * k.k AS window_start
    FROM stg_payments p, range(4) AS k(k)
    WHERE p.attempted_at IS NOT NULL
)
SELECT window_start, payment_method, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE payment_status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM fr_windows
GROUP BY ALL
