WITH lk_gateway AS (
    SELECT currency, sum(payment_amount) AS gateway_total
    FROM stg_payments WHERE payment_status = 'succeeded' GROUP BY currency
),
lk_deduped AS (
    SELECT currency, sum(payment_amount) AS deduped_total FROM settlements GROUP BY currency
),
lk_ledger AS (
    SELECT currency, sum(recognised_revenue) AS rec FROM ledger GROUP BY currency
),
lk_fees AS (
    SELECT currency, sum(coalesce(gateway_fee, 0)) AS fees
    FROM ledger WHERE revenue_category = 'recognisable' GROUP BY currency
),
lk_rows AS (
    SELECT g.currency, FALSE AS is_total,
           round(g.gateway_total, 2) AS gateway_total,
           round(a.rec, 2) AS defensible_revenue,
           round(g.gateway_total - a.rec, 2) AS overstatement,
           round(coalesce(f.fees, 0), 2) AS fees
    FROM lk_gateway g
    JOIN lk_deduped d ON g.currency = d.currency
    JOIN lk_ledger a ON g.currency = a.currency
    LEFT JOIN lk_fees f ON g.currency = f.currency
),
lk_all AS (
    SELECT * FROM lk_rows
    UNION ALL
    SELECT NULL, TRUE, sum(gateway_total), sum(defensible_revenue), sum(overstatement),
           (SELECT round(coalesce(sum(coalesce(gateway_fee, 0)), 0), 2) FROM ledger WHERE revenue_category = 'recognisable')
    FROM lk_rows
)
SELECT currency, is_total,
       CAST(gateway_total AS DECIMAL(38, 2)) AS gateway_total,
       CAST(defensible_revenue AS DECIMAL(38, 2)) AS defensible_revenue,
       CAST(overstatement AS DECIMAL(38, 2)) AS overstatement,
       CAST(fees AS DECIMAL(38, 2)) AS fees,
       CAST(overstatement AS DOUBLE) / nullif(CAST(gateway_total AS DOUBLE), 0) AS overstatement_share,
       CAST(overstatement AS DOUBLE) / nullif(CAST(defensible_revenue AS DOUBLE), 0) AS share_of_recognised,
       CAST(fees AS DOUBLE) / nullif(CAST(defensible_revenue AS DOUBLE), 0) AS fee_rate
FROM lk_all
