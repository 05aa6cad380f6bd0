WITH rated AS (
    SELECT date_trunc('month', paid_at)::DATE AS month, currency, recognised_revenue,
           CASE WHEN currency = 'USD' THEN 1 ELSE (
               SELECT max_by(usd_per_unit, rate_date) FROM fx_rates f
               WHERE f.currency = l.currency AND f.rate_date <= l.paid_at::DATE) END AS paid_rate,
           CASE WHEN currency = 'USD' THEN 1 ELSE (
               SELECT max_by(usd_per_unit, rate_date) FROM fx_rates f
               WHERE f.currency = l.currency AND f.rate_date <= last_day(l.paid_at)) END AS end_rate
    FROM ledger l
    WHERE revenue_category = 'recognisable' AND paid_at IS NOT NULL
),
converted AS (
    SELECT *, paid_rate IS NOT NULL AND end_rate IS NOT NULL AS known,
           round(recognised_revenue::DECIMAL(18, 2) * paid_rate::DECIMAL(18, 6), 2) AS at_payment,
           round(recognised_revenue::DECIMAL(18, 2) * end_rate::DECIMAL(18, 6), 2) AS at_month_end
    FROM rated
)
SELECT month, currency, coalesce(sum(recognised_revenue) FILTER (WHERE known), 0) AS recognised_revenue,
       coalesce(sum(at_payment) FILTER (WHERE known), 0) AS usd_payment_date,
       coalesce(sum(at_month_end) FILTER (WHERE known), 0) AS usd_month_end,
       coalesce(sum(at_month_end - at_payment) FILTER (WHERE known), 0) AS difference,
       count(*) FILTER (WHERE NOT known) AS unconverted_rows
FROM converted
GROUP BY month, currency
