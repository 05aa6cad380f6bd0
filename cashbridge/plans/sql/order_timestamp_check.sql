-- Hour boundaries crossed: whole days times 24 plus the change in hour of day.
SELECT order_id, order_status, ordered_at, status_updated_at,
       24 * (CAST(status_updated_at AS DATE) - CAST(ordered_at AS DATE))
           + hour(status_updated_at) - hour(ordered_at) AS hours_difference
FROM stg_orders
WHERE ordered_at > status_updated_at
