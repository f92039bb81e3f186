WITH w AS (SELECT DISTINCT * FROM fact_shipments WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00'),
k AS (
  SELECT fs_shipments_key, count(*) AS variants, bool_or(fs_equipment IS NULL OR fs_returned IS NULL) AS null_flag, any_value(fs_order_info_key) AS fs_order_info_key, any_value(fs_customer_billto_key) AS fs_customer_billto_key, any_value(fs_customer_shipto_key) AS fs_customer_shipto_key, any_value(fs_job_key) AS fs_job_key, any_value(fs_product_key) AS fs_product_key
  FROM w GROUP BY fs_shipments_key
), r AS (
  SELECT fs_shipments_key,
         CASE WHEN variants > 1 THEN 'conflicting_copies' WHEN null_flag THEN 'null_flag'
              WHEN NOT EXISTS (SELECT 1 FROM dim_order_info d WHERE d.doi_order_info_key = k.fs_order_info_key) THEN 'orphan_order_info'
              WHEN NOT EXISTS (SELECT 1 FROM dim_billto d WHERE d.dcb_customer_billto_key = k.fs_customer_billto_key) THEN 'orphan_billto'
              WHEN NOT EXISTS (SELECT 1 FROM dim_shipto d WHERE d.dcs_customer_shipto_key = k.fs_customer_shipto_key) THEN 'orphan_shipto'
              WHEN NOT EXISTS (SELECT 1 FROM dim_job d WHERE d.dj_job_key = k.fs_job_key) THEN 'orphan_job'
              WHEN NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.dep_equipment_product_key = k.fs_product_key) THEN 'orphan_product'
         END AS reason
  FROM k
)
SELECT fs_shipments_key, reason, reason IS NOT NULL AS quarantined FROM r
