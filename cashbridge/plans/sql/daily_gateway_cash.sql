WITH dg AS (
    SELECT CAST(processed_at AS DATE) AS day, currency, count(*) AS gross_rows,
           CAST(sum(payment_amount) AS DECIMAL(38, 2)) AS gross_amount,
           CAST(sum(coalesce(gateway_fee, 0)) AS DECIMAL(38, 2)) AS fees
    FROM stg_payments WHERE payment_status = 'succeeded' GROUP BY 1, 2
),
dk AS (
    SELECT CAST(processed_at AS DATE) AS day, currency, sum(payment_amount) AS kept
    FROM settlements GROUP BY 1, 2
)
SELECT dg.day, dg.currency, dg.gross_rows, dg.gross_amount,
       CAST(coalesce(dk.kept, 0) AS DECIMAL(38, 2)) AS kept_amount, dg.fees
FROM dg LEFT JOIN dk ON dg.day IS NOT DISTINCT FROM dk.day AND dg.currency IS NOT DISTINCT FROM dk.currency
