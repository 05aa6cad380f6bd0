SELECT count(*) FILTER (WHERE failed_attempts > 0) AS orders_with_failure,
       count(*) FILTER (WHERE attempt_outcome = 'recovered_after_retry') AS recovered,
       CAST(count(*) FILTER (WHERE attempt_outcome = 'recovered_after_retry') AS DOUBLE)
           / nullif(count(*) FILTER (WHERE failed_attempts > 0), 0) AS recovery_rate,
       CAST(round(sum(CASE WHEN attempt_outcome = 'all_attempts_failed' THEN order_amount END), 2) AS DECIMAL(38, 2)) AS never_collected
FROM attempts
