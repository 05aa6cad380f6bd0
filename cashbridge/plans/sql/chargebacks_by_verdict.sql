WITH states AS (
    SELECT dispute_id, payment_id, amount, lower(event_type) AS state
    FROM raw_disputes
    QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY occurred_at DESC, event_id DESC) = 1
),
charged_back AS (
    SELECT p.order_id, sum(s.amount) AS amount
    FROM states s
    JOIN (SELECT DISTINCT payment_id, order_id FROM stg_payments WHERE payment_status = 'succeeded') p
        ON p.payment_id = s.payment_id
    WHERE s.state IN ('lost', 'reversed')
    GROUP BY p.order_id
),
single AS (
    SELECT * FROM ledger
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY revenue_category = 'recognisable' DESC, revenue_category DESC
    ) = 1
)
SELECT o.revenue_category, o.currency, count(*) AS orders, count(c.order_id) AS charged_back_orders,
       coalesce(sum(c.amount), 0) AS charged_back,
       coalesce(sum(o.refund_amount) FILTER (WHERE c.order_id IS NOT NULL), 0) AS refunded_too,
       sum(o.recognised_revenue) AS recognised,
       CASE WHEN o.revenue_category = 'recognisable'
            THEN sum(o.recognised_revenue) - coalesce(sum(c.amount), 0) ELSE 0 END AS after_chargebacks
FROM single o
LEFT JOIN charged_back c ON c.order_id = o.order_id
GROUP BY o.revenue_category, o.currency
