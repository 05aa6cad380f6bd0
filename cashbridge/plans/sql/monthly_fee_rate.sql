SELECT date_trunc('month', processed_at)::DATE AS month, currency, payment_method,
       count(*) AS payments,
       CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS captured,
       CAST(sum(coalesce(gateway_fee, 0)) AS DECIMAL(38, 2)) AS fees,
       CAST(sum(coalesce(gateway_fee, 0)) AS DOUBLE) / nullif(CAST(sum(payment_amount) AS DOUBLE), 0) AS fee_rate
FROM settlements WHERE processed_at IS NOT NULL
GROUP BY ALL
