SELECT DISTINCT order_id, currency, payment_amount, refund_amount, recognised_revenue
FROM ledger WHERE recognised_revenue < 0
