WITH captured AS (
    SELECT * FROM stg_payments WHERE payment_status = 'succeeded'
),
steps AS (
    SELECT order_id, ordered_at AS happened, 0 AS place, 'ordered' AS step FROM stg_orders
    UNION ALL SELECT order_id, min(attempted_at), 1, 'failed' FROM stg_payments WHERE payment_status = 'failed' GROUP BY order_id
    UNION ALL SELECT order_id, min(processed_at), 2, 'paid' FROM captured GROUP BY order_id
    UNION ALL SELECT order_id, min(shipped_at), 3, 'shipped' FROM stg_shipping GROUP BY order_id
    UNION ALL SELECT order_id, min(delivered_at), 4, 'delivered' FROM stg_shipping GROUP BY order_id
    UNION ALL SELECT order_id, min(occurred_at), 5, 'disputed'
              FROM raw_disputes d JOIN captured c ON d.payment_id = c.payment_id GROUP BY order_id
    UNION ALL SELECT order_id, min(refunded_at), 6, 'refunded' FROM stg_refunds WHERE refund_status = 'completed' GROUP BY order_id
),
paths AS (
    SELECT order_id, string_agg(step, ' > ' ORDER BY happened, place) AS path FROM steps WHERE happened IS NOT NULL GROUP BY order_id
)
SELECT o.order_status, p.path, count(*) AS orders,
       CAST(coalesce(sum(o.order_amount), 0) AS DECIMAL(38, 2)) AS order_value,
       CAST(coalesce(sum(s.payment_amount), 0) AS DECIMAL(38, 2)) AS charged
FROM stg_orders o JOIN paths p ON o.order_id = p.order_id
LEFT JOIN settlements s ON o.order_id = s.order_id
GROUP BY ALL
