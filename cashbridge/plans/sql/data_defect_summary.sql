SELECT
    (SELECT count(*) FROM stg_shipping WHERE delivered_at IS NOT NULL AND shipped_at IS NULL) AS delivered_without_ship_date,
    (SELECT count(*) FROM stg_orders WHERE status_updated_at < ordered_at) AS updated_before_created,
    (SELECT count(*) FROM stg_orders o
      WHERE o.order_status = 'cancelled'
        AND EXISTS (SELECT 1 FROM settlements p WHERE p.order_id = o.order_id)
        AND NOT EXISTS (SELECT 1 FROM stg_shipping s WHERE s.order_id = o.order_id)) AS cancelled_charged_no_shipment,
    (SELECT count(*) FROM stg_orders o
      WHERE NOT EXISTS (SELECT 1 FROM settlements p WHERE p.order_id = o.order_id)) AS never_charged
