-- Staged feeds, kept payments, refund totals and the order ledger.
WITH stg_orders AS (
    SELECT order_id, customer_id, lower(order_status) AS order_status, order_amount,
           upper(currency) AS currency, created_at AS ordered_at, updated_at AS status_updated_at
    FROM raw_orders
),
stg_payments AS (
    SELECT payment_id, order_id, lower(payment_status) AS payment_status, amount AS payment_amount,
           upper(currency) AS currency, lower(payment_method) AS payment_method, gateway_fee,
           attempted_at, processed_at
    FROM raw_payments
),
stg_refunds AS (
    SELECT refund_id, order_id, payment_id, refund_amount, upper(currency) AS currency,
           lower(refund_reason) AS refund_reason, lower(refund_status) AS refund_status,
           requested_at, processed_at AS refunded_at
    FROM raw_refunds
),
stg_shipping AS (
    SELECT shipment_id, order_id, lower(carrier) AS carrier, shipping_cost,
           lower(status) AS shipment_status, shipped_at, delivered_at
    FROM raw_shipping
),
settlements AS (
    -- The earliest capture per order; undated captures rank last, then the lowest id.
    SELECT payment_id, order_id, payment_amount, currency, payment_method, gateway_fee,
           attempted_at, processed_at
    FROM stg_payments
    WHERE payment_status = 'succeeded'
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY processed_at IS NULL, processed_at, payment_id
    ) = 1
),
refund_totals AS (
    SELECT order_id, CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS refund_amount,
           min(refunded_at) AS first_refunded_at
    FROM stg_refunds
    WHERE refund_status = 'completed'
    GROUP BY order_id
),
facts AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.currency, o.order_amount, o.ordered_at,
           p.payment_amount, p.gateway_fee, p.processed_at AS paid_at,
           CAST(coalesce(r.refund_amount, 0) AS DECIMAL(38, 2)) AS refund_amount,
           r.first_refunded_at AS refunded_at, s.shipped_at, s.delivered_at
    FROM stg_orders o
    LEFT JOIN settlements p ON o.order_id = p.order_id
    LEFT JOIN refund_totals r ON o.order_id = r.order_id
    LEFT JOIN stg_shipping s ON o.order_id = s.order_id
),
classified AS (
    SELECT *,
           CASE
               WHEN payment_amount IS NULL THEN 'never_charged'
               WHEN order_status = 'cancelled' THEN 'cancelled_but_charged'
               WHEN order_status = 'placed' THEN 'placed_but_charged'
               WHEN shipped_at IS NULL AND delivered_at IS NULL THEN 'charged_not_shipped'
               ELSE 'recognisable'
           END AS revenue_category
    FROM facts
),
ledger AS (
    SELECT *,
           CAST(CASE WHEN revenue_category = 'recognisable'
                     THEN payment_amount - refund_amount ELSE 0 END AS DECIMAL(38, 2))
               AS recognised_revenue
    FROM classified
),
attempts AS (
    SELECT o.order_id, o.order_status, o.order_amount,
           coalesce(a.total_attempts, 0) AS total_attempts,
           coalesce(a.failed_attempts, 0) AS failed_attempts,
           coalesce(a.successful_attempts, 0) AS successful_attempts,
           CASE
               WHEN a.order_id IS NULL THEN 'no_payment_attempted'
               WHEN a.successful_attempts = 0 THEN 'all_attempts_failed'
               WHEN a.failed_attempts = 0 THEN 'first_time_success'
               ELSE 'recovered_after_retry'
           END AS attempt_outcome
    FROM stg_orders o
    LEFT JOIN (
        SELECT order_id, count(*) AS total_attempts,
               count(*) FILTER (WHERE payment_status = 'failed') AS failed_attempts,
               count(*) FILTER (WHERE payment_status = 'succeeded') AS successful_attempts
        FROM stg_payments
        GROUP BY order_id
    ) a ON o.order_id = a.order_id
)
