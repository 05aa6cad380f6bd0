WITH rr_rows AS (
    SELECT currency, paid_at, recognised_revenue, CAST(paid_at AS DATE) AS d
    FROM ledger WHERE revenue_category = 'recognisable' AND paid_at IS NOT NULL
),
rr_rated AS (
    SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1 ELSE r.usd_per_unit END AS rate
    FROM rr_rows x ASOF LEFT JOIN fx_rates r ON x.currency = r.currency AND x.d >= r.rate_date
)
SELECT date_trunc('month', paid_at)::DATE AS month, count(*) AS rows,
       CAST(sum(round(recognised_revenue * rate, 2)) AS DECIMAL(38, 2)) AS recognised_usd,
       count(*) FILTER (WHERE rate IS NULL) AS unconverted_rows
FROM rr_rated GROUP BY 1
