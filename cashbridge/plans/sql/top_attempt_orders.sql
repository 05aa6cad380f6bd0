SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, order_id) AS INTEGER) AS rank,
       order_id, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       count(*) FILTER (WHERE payment_status = 'succeeded') AS succeeded,
       min(attempted_at) AS first_attempt_at, max(attempted_at) AS last_attempt_at
FROM stg_payments WHERE order_id IS NOT NULL
GROUP BY order_id
QUALIFY rank <= 10
