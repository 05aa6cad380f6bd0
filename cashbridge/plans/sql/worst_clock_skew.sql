SELECT CAST(row_number() OVER (ORDER BY datediff('hour', ordered_at, status_updated_at), order_id) AS INTEGER) AS rank,
       order_id, order_status, ordered_at, status_updated_at,
       datediff('hour', ordered_at, status_updated_at) AS hours_difference
FROM stg_orders WHERE status_updated_at < ordered_at
QUALIFY rank <= 20
