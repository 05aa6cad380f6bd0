WITH sp_rows AS (
    SELECT * FROM stg_payments WHERE payment_status = 'succeeded' AND order_id IS NOT NULL
),
sp_ids AS (
    SELECT order_id, payment_id, max(payment_amount) AS amount FROM sp_rows GROUP BY 1, 2
),
sp_orders AS (
    SELECT r.order_id, r.successful_rows, r.distinct_amounts, i.total_charged
    FROM (SELECT order_id, count(*) AS successful_rows, count(DISTINCT payment_amount) AS distinct_amounts
          FROM sp_rows GROUP BY order_id) r
    JOIN (SELECT order_id, CAST(sum(amount) AS DECIMAL(38, 2)) AS total_charged FROM sp_ids GROUP BY order_id) i
      ON r.order_id = i.order_id
    WHERE r.distinct_amounts >= 2
)
SELECT o.order_id, o.successful_rows, o.distinct_amounts, o.total_charged,
       s.payment_amount AS kept_amount,
       CAST(o.total_charged - s.payment_amount AS DECIMAL(38, 2)) AS dropped_amount
FROM sp_orders o LEFT JOIN settlements s ON s.order_id = o.order_id
