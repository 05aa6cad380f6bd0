-- uses: revenue_bridge
SELECT * FROM (
    SELECT CAST(sum(CASE WHEN step < 7 THEN amount ELSE 0 END) AS DECIMAL(38, 2)) AS sum_of_steps,
           CAST(max(CASE WHEN step = 7 THEN amount END) AS DECIMAL(38, 2)) AS stated_total
    FROM rpt_revenue_bridge
) totals
WHERE abs(sum_of_steps - stated_total) > 0.01
