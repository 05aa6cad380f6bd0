SELECT attempt_outcome,
       count(*) AS orders,
       sum(failed_attempts) AS failed_attempts,
       CAST((200 * sum(total_attempts) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_attempts_per_order,
       round(sum(order_amount), 2) AS order_value
FROM attempts
GROUP BY attempt_outcome
ORDER BY orders DESC
