-- with: eligible_shipments
WITH s AS (SELECT DISTINCT fs_shipments_key, fs_order_info_key, fs_customer_billto_key, fs_customer_shipto_key, fs_job_key, fs_product_key, fs_sales_channel_personnel_key, fs_sales_channel_office_key FROM eligible_shipments)
SELECT 'order_info' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_order_info d WHERE d.doi_order_info_key = s.fs_order_info_key)) AS orphan_shipments,
       count(DISTINCT fs_order_info_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_order_info d WHERE d.doi_order_info_key = s.fs_order_info_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'billto' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_billto d WHERE d.dcb_customer_billto_key = s.fs_customer_billto_key)) AS orphan_shipments,
       count(DISTINCT fs_customer_billto_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_billto d WHERE d.dcb_customer_billto_key = s.fs_customer_billto_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'shipto' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_shipto d WHERE d.dcs_customer_shipto_key = s.fs_customer_shipto_key)) AS orphan_shipments,
       count(DISTINCT fs_customer_shipto_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_shipto d WHERE d.dcs_customer_shipto_key = s.fs_customer_shipto_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'job' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_job d WHERE d.dj_job_key = s.fs_job_key)) AS orphan_shipments,
       count(DISTINCT fs_job_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_job d WHERE d.dj_job_key = s.fs_job_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'product' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.dep_equipment_product_key = s.fs_product_key)) AS orphan_shipments,
       count(DISTINCT fs_product_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.dep_equipment_product_key = s.fs_product_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'personnel' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_sales_personnel d WHERE d.dscp_sales_channel_personnel_key = s.fs_sales_channel_personnel_key)) AS orphan_shipments,
       count(DISTINCT fs_sales_channel_personnel_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_sales_personnel d WHERE d.dscp_sales_channel_personnel_key = s.fs_sales_channel_personnel_key)) AS orphan_keys
FROM s
UNION ALL
SELECT 'office' AS dimension, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_sales_office d WHERE d.dsco_sales_channel_office_key = s.fs_sales_channel_office_key)) AS orphan_shipments,
       count(DISTINCT fs_sales_channel_office_key) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_sales_office d WHERE d.dsco_sales_channel_office_key = s.fs_sales_channel_office_key)) AS orphan_keys
FROM s
