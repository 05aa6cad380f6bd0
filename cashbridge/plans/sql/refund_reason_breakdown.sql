SELECT regexp_replace(split_part(lower(refund_reason), ':', 1), '^\s+|\s+$', '', 'g') AS reason_group,
       lower(refund_status) AS refund_status,
       count(*) AS refunds,
       CAST(sum(refund_amount) AS DECIMAL(38, 2)) AS amount
FROM stg_refunds GROUP BY 1, 2
