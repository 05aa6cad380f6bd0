SELECT order_id, customer_id, order_status, currency, order_amount, ordered_at, payment_amount, gateway_fee, paid_at, refund_amount, refunded_at, shipped_at, delivered_at FROM facts
