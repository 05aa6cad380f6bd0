WITH by_status AS (
    SELECT order_status, count(*) AS orders, CAST(sum(order_amount) AS DECIMAL(38, 2)) AS order_value
    FROM stg_orders GROUP BY order_status
)
SELECT order_status, orders, order_value,
       CAST(order_value AS DOUBLE) / nullif(CAST((SELECT sum(order_value) FROM by_status) AS DOUBLE), 0) AS value_share
FROM by_status
