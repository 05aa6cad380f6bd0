SELECT * FROM refund_totals
