WITH bc_parts AS (
    SELECT currency, 'g' AS src, payment_amount AS gross, 0 AS kept, 0 AS c, 0 AS p, 0 AS n, 0 AS r, 0 AS rec
    FROM stg_payments WHERE payment_status = 'succeeded'
    UNION ALL
    SELECT currency, 'k', 0, payment_amount, 0, 0, 0, 0, 0 FROM settlements
    UNION ALL
    SELECT currency, 'l', 0, 0,
           CASE revenue_category WHEN 'cancelled_but_charged' THEN payment_amount ELSE 0 END,
           CASE revenue_category WHEN 'placed_but_charged' THEN payment_amount ELSE 0 END,
           CASE revenue_category WHEN 'charged_not_shipped' THEN payment_amount ELSE 0 END,
           CASE revenue_category WHEN 'recognisable' THEN refund_amount ELSE 0 END,
           recognised_revenue
    FROM ledger
),
bc_sums AS (
    SELECT currency, sum(gross) AS g, sum(kept) AS k, sum(c) AS c, sum(p) AS p, sum(n) AS n,
           sum(r) AS r, sum(rec) AS rec
    FROM bc_parts
    WHERE currency IS NOT NULL
    GROUP BY currency
    -- Only currencies seen by the gateway, the kept payments and the ledger.
    HAVING count(DISTINCT src) = 3
)
SELECT currency,
       round(g, 2) AS gateway_total,
       round(k - g, 2) AS duplicate_webhooks,
       round(-c, 2) AS cancelled_but_charged,
       round(-p, 2) AS placed_but_charged,
       round(-n, 2) AS no_shipping_evidence,
       round(-r, 2) AS refunds,
       round(rec, 2) AS defensible_revenue,
       round(g - rec, 2) AS overstatement
FROM bc_sums
