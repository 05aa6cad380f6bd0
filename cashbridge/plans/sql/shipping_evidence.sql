SELECT o.order_status,
       count(*) AS paid_orders,
       count(s.order_id) AS has_shipment_row,
       count(s.shipped_at) AS has_ship_date,
       count(s.delivered_at) AS has_delivery_date,
       round(coalesce(sum(CASE WHEN s.shipped_at IS NULL THEN p.payment_amount END), 0), 2) AS cash_never_shipped
FROM stg_orders o
JOIN settlements p ON o.order_id = p.order_id
LEFT JOIN stg_shipping s ON o.order_id = s.order_id
GROUP BY o.order_status
