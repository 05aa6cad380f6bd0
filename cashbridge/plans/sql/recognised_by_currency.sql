SELECT currency, count(*) AS orders, CAST(sum(recognised_revenue) AS DECIMAL(38, 2)) AS recognised_revenue
FROM ledger WHERE recognised_revenue > 0 GROUP BY currency
