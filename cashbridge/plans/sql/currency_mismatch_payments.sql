SELECT p.order_id, p.payment_id, o.currency AS order_currency, p.currency AS payment_currency, p.payment_amount
FROM settlements p JOIN stg_orders o ON o.order_id = p.order_id
WHERE o.currency IS NOT NULL AND p.currency IS NOT NULL AND upper(o.currency) <> upper(p.currency)
