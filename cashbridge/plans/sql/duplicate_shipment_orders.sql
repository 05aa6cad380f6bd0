SELECT order_id, count(*) AS shipment_rows, min(shipped_at) AS first_shipped_at,
       max(shipped_at) AS last_shipped_at, count(*) - 1 AS extra_ledger_rows
FROM stg_shipping GROUP BY order_id HAVING count(*) >= 2
