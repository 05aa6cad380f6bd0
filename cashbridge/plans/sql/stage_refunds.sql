SELECT * FROM stg_refunds
