WITH states AS (
    SELECT dispute_id, payment_id, amount, lower(event_type) AS state
    FROM raw_disputes
    QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY occurred_at DESC, event_id DESC) = 1
),
captured AS (
    SELECT DISTINCT ON (payment_id) * FROM stg_payments WHERE payment_status = 'succeeded' ORDER BY payment_id
),
matched AS (
    SELECT c.payment_id, c.payment_amount, date_trunc('month', c.processed_at)::DATE AS month, c.currency, c.payment_method,
           (SELECT count(*) FROM states s WHERE s.payment_id = c.payment_id) AS disputes,
           (SELECT sum(amount) FROM states s WHERE s.payment_id = c.payment_id AND state IN ('opened', 'under_review')) AS opened,
           (SELECT sum(amount) FROM states s WHERE s.payment_id = c.payment_id AND state = 'lost') AS lost,
           (SELECT sum(amount) FROM states s WHERE s.payment_id = c.payment_id AND state = 'reversed') AS reversed
    FROM captured c
)
SELECT month, currency, payment_method, count(*) AS captures, sum(payment_amount) AS captured_amount,
       count(*) FILTER (WHERE disputes > 0) AS disputed_captures,
       coalesce(sum(opened), 0) AS open_amount, coalesce(sum(lost), 0) AS lost_amount,
       coalesce(sum(reversed), 0) AS reversed_amount,
       (coalesce(sum(opened), 0) + coalesce(sum(lost), 0) + coalesce(sum(reversed), 0))::DOUBLE
           / nullif(sum(payment_amount), 0)::DOUBLE AS exposure_share
FROM matched
GROUP BY month, currency, payment_method
