SELECT (SELECT count(*) FROM stg_payments WHERE payment_status = 'succeeded') AS before_dedup,
       (SELECT count(*) FROM settlements) AS after_dedup
