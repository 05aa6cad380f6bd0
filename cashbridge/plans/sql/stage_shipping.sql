SELECT * FROM stg_shipping
