WITH fg_days AS (
    SELECT currency, CAST(processed_at AS DATE) AS day, count(*) AS payments,
           CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS amount
    FROM stg_payments
    WHERE payment_status = 'succeeded' AND processed_at IS NOT NULL AND currency IN ('GBP', 'EUR')
    GROUP BY 1, 2
)
SELECT g.currency, g.day, g.payments, g.amount,
       (SELECT max(r.rate_date) FROM fx_rates r WHERE r.currency = g.currency AND r.rate_date < g.day) AS fallback_date
FROM fg_days g
WHERE NOT EXISTS (SELECT 1 FROM fx_rates r WHERE r.currency = g.currency AND r.rate_date = g.day)
