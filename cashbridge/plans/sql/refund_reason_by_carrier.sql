WITH rc_rows AS (
    SELECT f.order_id, regexp_replace(split_part(lower(f.refund_reason), ':', 1), '^\s+|\s+$', '', 'g') AS reason_group,
           f.refund_amount, s.carrier
    FROM stg_refunds f
    JOIN (SELECT DISTINCT order_id, carrier FROM stg_shipping) s ON s.order_id = f.order_id
    WHERE f.refund_status = 'completed'
)
SELECT carrier, reason_group, count(*) AS refunds, count(DISTINCT order_id) AS orders,
       CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS amount
FROM rc_rows GROUP BY ALL
