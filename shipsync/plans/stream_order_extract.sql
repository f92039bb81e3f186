-- with: dim_billto, dim_shipto, dim_job, stg_order_extract
SELECT * FROM stg_order_extract
