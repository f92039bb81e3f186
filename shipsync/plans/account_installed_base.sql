WITH s AS (
  SELECT DISTINCT * FROM fact_shipments WHERE fs_equipment = 1 AND fs_returned = 0
)
SELECT dcb_oracle_customer_number AS customer_number, dep_equipment_product_family AS product_family,
       count(*) AS shipments, coalesce(sum(fs_quantity), 0)::BIGINT AS units,
       min(try_strptime(fs_shipdate_key::VARCHAR, '%Y%m%d'))::DATE AS first_ship_date,
       max(try_strptime(fs_shipdate_key::VARCHAR, '%Y%m%d'))::DATE AS last_ship_date
FROM s
LEFT JOIN dim_billto ON dcb_customer_billto_key = fs_customer_billto_key
LEFT JOIN dim_product ON dep_equipment_product_key = fs_product_key
GROUP BY 1, 2
