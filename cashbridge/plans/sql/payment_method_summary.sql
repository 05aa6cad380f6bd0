WITH pm AS (
    SELECT payment_method, count(*) AS attempts,
           count(*) FILTER (WHERE payment_status = 'failed') AS failed,
           count(*) FILTER (WHERE payment_status = 'succeeded') AS succeeded,
           CAST(sum(CASE WHEN payment_status = 'succeeded' THEN payment_amount END) AS DECIMAL(38, 2)) AS succeeded_amount,
           CAST(sum(CASE WHEN payment_status = 'succeeded' THEN coalesce(gateway_fee, 0) ELSE 0 END) AS DECIMAL(38, 2)) AS fees
    FROM stg_payments GROUP BY payment_method
)
SELECT payment_method, attempts, failed, succeeded,
       CAST(succeeded AS DOUBLE) / nullif(attempts, 0) AS success_rate,
       succeeded_amount, fees,
       CAST(fees AS DOUBLE) / nullif(CAST(succeeded_amount AS DOUBLE), 0) AS fee_rate
FROM pm
