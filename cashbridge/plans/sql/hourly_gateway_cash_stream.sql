SELECT date_trunc('hour', processed_at) AS window_start, currency,
       count(*) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS amount,
       CAST(sum(coalesce(gateway_fee, 0)) AS DECIMAL(38, 2)) AS fees
FROM stg_payments
WHERE payment_status = 'succeeded' AND processed_at IS NOT NULL
GROUP BY ALL
