-- uses: revenue_by_month
SELECT * FROM rpt_revenue_by_month
