SELECT carrier, count(*) AS shipments,
       count(*) FILTER (WHERE shipped_at IS NULL) AS missing_ship_date,
       count(*) FILTER (WHERE delivered_at IS NULL) AS missing_delivery_date,
       avg(CASE WHEN shipped_at IS NOT NULL AND delivered_at IS NOT NULL
                THEN epoch_us(delivered_at - shipped_at) / 3600000000.0 END) AS mean_transit_hours,
       CAST(sum(shipping_cost) AS DECIMAL(38, 2)) AS shipping_cost
FROM stg_shipping GROUP BY carrier
