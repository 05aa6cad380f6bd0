SELECT DISTINCT order_id, customer_id, currency, payment_amount, paid_at,
       CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - paid_at) / 3600000000) AS BIGINT) AS hours_waiting
FROM ledger
WHERE revenue_category = 'placed_but_charged' AND paid_at IS NOT NULL
  AND paid_at <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 48 HOUR
