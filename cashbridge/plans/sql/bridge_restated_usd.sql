WITH bu_pay AS (
    SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1 ELSE r.usd_per_unit END AS rate
    FROM (SELECT currency, payment_amount, CAST(attempted_at AS DATE) AS d
          FROM stg_payments WHERE payment_status = 'succeeded') x
    ASOF LEFT JOIN fx_rates r ON x.currency = r.currency AND x.d >= r.rate_date
),
bu_kept AS (
    SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1 ELSE r.usd_per_unit END AS rate
    FROM (SELECT currency, payment_amount, CAST(attempted_at AS DATE) AS d FROM settlements) x
    ASOF LEFT JOIN fx_rates r ON x.currency = r.currency AND x.d >= r.rate_date
),
bu_led AS (
    SELECT x.*, CASE WHEN x.currency = 'USD' THEN 1 ELSE r.usd_per_unit END AS rate
    FROM (SELECT currency, revenue_category AS cat, payment_amount, refund_amount, recognised_revenue,
                 coalesce(gateway_fee, 0) AS fee, CAST(ordered_at AS DATE) AS d FROM ledger) x
    ASOF LEFT JOIN fx_rates r ON x.currency = r.currency AND x.d >= r.rate_date
),
bu_g AS (
    SELECT sum(round(payment_amount * rate, 2)) AS g, count(*) FILTER (WHERE rate IS NULL) AS gk FROM bu_pay
),
bu_d AS (
    SELECT sum(round(payment_amount * rate, 2)) AS d, count(*) FILTER (WHERE rate IS NULL) AS dk FROM bu_kept
),
bu_l AS (
    SELECT
        sum(CASE WHEN cat = 'cancelled_but_charged' THEN round(payment_amount * rate, 2) END) AS s3,
        sum(CASE WHEN cat = 'placed_but_charged' THEN round(payment_amount * rate, 2) END) AS s4,
        sum(CASE WHEN cat = 'charged_not_shipped' THEN round(payment_amount * rate, 2) END) AS s5,
        sum(CASE WHEN cat = 'recognisable' THEN round(refund_amount * rate, 2) END) AS s6,
        sum(round(recognised_revenue * rate, 2)) AS s7,
        sum(CASE WHEN cat = 'recognisable' THEN round(fee * rate, 2) END) AS s8,
        sum(CASE WHEN cat <> 'recognisable' THEN round(fee * rate, 2) END) AS s10,
        count(*) FILTER (WHERE rate IS NULL AND cat = 'cancelled_but_charged') AS k3,
        count(*) FILTER (WHERE rate IS NULL AND cat = 'placed_but_charged') AS k4,
        count(*) FILTER (WHERE rate IS NULL AND cat = 'charged_not_shipped') AS k5,
        count(*) FILTER (WHERE rate IS NULL AND cat = 'recognisable') AS k6,
        count(*) FILTER (WHERE rate IS NULL) AS k7,
        count(*) FILTER (WHERE rate IS NULL AND cat <> 'recognisable') AS k10
    FROM bu_led
)
SELECT step, CAST(amount_usd AS DECIMAL(38, 2)) AS amount_usd, skipped_rows FROM (
    SELECT 1 AS step, g AS amount_usd, gk AS skipped_rows FROM bu_g
    UNION ALL SELECT 2, -(g - d), gk + dk FROM bu_g, bu_d
    UNION ALL SELECT 3, -s3, k3 FROM bu_l
    UNION ALL SELECT 4, -s4, k4 FROM bu_l
    UNION ALL SELECT 5, -s5, k5 FROM bu_l
    UNION ALL SELECT 6, -s6, k6 FROM bu_l
    UNION ALL SELECT 7, s7, k7 FROM bu_l
    UNION ALL SELECT 8, -s8, k6 FROM bu_l
    UNION ALL SELECT 9, s7 - s8, k7 FROM bu_l
    UNION ALL SELECT 10, -s10, k10 FROM bu_l
) steps
