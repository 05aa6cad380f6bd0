WITH df_orders AS (
    SELECT order_id, max(paid_at) AS paid_at, max(payment_amount) AS amount,
           min(least(shipped_at, delivered_at)) AS earned_at
    FROM ledger GROUP BY order_id
    HAVING bool_or(revenue_category = 'recognisable') AND max(paid_at) IS NOT NULL
),
df_posts AS (
    SELECT date_trunc('month', paid_at)::DATE AS month, amount AS received, 0 AS earned FROM df_orders
    UNION ALL
    SELECT date_trunc('month', earned_at)::DATE, 0, amount FROM df_orders WHERE earned_at IS NOT NULL
),
df_monthly AS (
    SELECT month, sum(received) AS received, sum(earned) AS earned FROM df_posts GROUP BY month
),
df_calendar AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM df_monthly
),
df_filled AS (
    SELECT c.month, coalesce(m.received, 0) AS received, coalesce(m.earned, 0) AS earned
    FROM df_calendar c LEFT JOIN df_monthly m ON c.month = m.month
),
df_run AS (
    SELECT month, received, earned,
           sum(received - earned) OVER (ORDER BY month ROWS UNBOUNDED PRECEDING) AS closing
    FROM df_filled
)
SELECT month,
       CAST(closing - received + earned AS DECIMAL(38, 2)) AS opening,
       CAST(received AS DECIMAL(38, 2)) AS received,
       CAST(earned AS DECIMAL(38, 2)) AS earned,
       CAST(closing AS DECIMAL(38, 2)) AS closing
FROM df_run
