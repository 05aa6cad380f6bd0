-- uses: customer_revenue_summary
SELECT CAST(row_number() OVER (ORDER BY cash_collected - recognised DESC, customer_id) AS INTEGER) AS rank,
       customer_id, orders, cash_collected, recognised,
       CAST(cash_collected - recognised AS DECIMAL(38, 2)) AS overstatement
FROM rpt_customer_revenue_summary
WHERE customer_id IS NOT NULL
QUALIFY rank <= 20
