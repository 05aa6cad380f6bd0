SELECT CAST(round(sum(refund_amount), 2) AS DECIMAL(38, 2)) AS refunds_on_recognisable,
       CAST(round(sum(refund_amount) * 0.029, 2) AS DECIMAL(38, 2)) AS estimated_fees
FROM ledger WHERE revenue_category = 'recognisable'
