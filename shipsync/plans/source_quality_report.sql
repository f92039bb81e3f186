SELECT 'fact_shipments' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE fs_shipments_key IS NULL) AS BIGINT) AS violations FROM fact_shipments
UNION ALL
SELECT 'fact_shipments', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM fact_shipments GROUP BY fs_shipments_key)
UNION ALL
SELECT 'fact_shipments', 'repeated_row', CAST((SELECT count(*) FROM fact_shipments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_shipments)) AS BIGINT)
UNION ALL
SELECT 'dim_billto' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dcb_customer_billto_key IS NULL) AS BIGINT) AS violations FROM dim_billto
UNION ALL
SELECT 'dim_billto', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_billto GROUP BY dcb_customer_billto_key)
UNION ALL
SELECT 'dim_billto', 'repeated_row', CAST((SELECT count(*) FROM dim_billto) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_billto)) AS BIGINT)
UNION ALL
SELECT 'dim_shipto' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dcs_customer_shipto_key IS NULL) AS BIGINT) AS violations FROM dim_shipto
UNION ALL
SELECT 'dim_shipto', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_shipto GROUP BY dcs_customer_shipto_key)
UNION ALL
SELECT 'dim_shipto', 'repeated_row', CAST((SELECT count(*) FROM dim_shipto) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_shipto)) AS BIGINT)
UNION ALL
SELECT 'dim_job' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dj_job_key IS NULL) AS BIGINT) AS violations FROM dim_job
UNION ALL
SELECT 'dim_job', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_job GROUP BY dj_job_key)
UNION ALL
SELECT 'dim_job', 'repeated_row', CAST((SELECT count(*) FROM dim_job) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_job)) AS BIGINT)
UNION ALL
SELECT 'dim_order_info' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE doi_order_info_key IS NULL) AS BIGINT) AS violations FROM dim_order_info
UNION ALL
SELECT 'dim_order_info', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_order_info GROUP BY doi_order_info_key)
UNION ALL
SELECT 'dim_order_info', 'repeated_row', CAST((SELECT count(*) FROM dim_order_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_order_info)) AS BIGINT)
UNION ALL
SELECT 'dim_product' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dep_equipment_product_key IS NULL) AS BIGINT) AS violations FROM dim_product
UNION ALL
SELECT 'dim_product', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_product GROUP BY dep_equipment_product_key)
UNION ALL
SELECT 'dim_product', 'repeated_row', CAST((SELECT count(*) FROM dim_product) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_product)) AS BIGINT)
UNION ALL
SELECT 'dim_sales_personnel' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dscp_sales_channel_personnel_key IS NULL) AS BIGINT) AS violations FROM dim_sales_personnel
UNION ALL
SELECT 'dim_sales_personnel', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_sales_personnel GROUP BY dscp_sales_channel_personnel_key)
UNION ALL
SELECT 'dim_sales_personnel', 'repeated_row', CAST((SELECT count(*) FROM dim_sales_personnel) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_sales_personnel)) AS BIGINT)
UNION ALL
SELECT 'dim_sales_office' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE dsco_sales_channel_office_key IS NULL) AS BIGINT) AS violations FROM dim_sales_office
UNION ALL
SELECT 'dim_sales_office', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM dim_sales_office GROUP BY dsco_sales_channel_office_key)
UNION ALL
SELECT 'dim_sales_office', 'repeated_row', CAST((SELECT count(*) FROM dim_sales_office) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_sales_office)) AS BIGINT)
UNION ALL
SELECT 'legacy_order_header' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE soh_header_key IS NULL) AS BIGINT) AS violations FROM legacy_order_header
UNION ALL
SELECT 'legacy_order_header', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM legacy_order_header GROUP BY soh_header_key)
UNION ALL
SELECT 'legacy_order_header', 'repeated_row', CAST((SELECT count(*) FROM legacy_order_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM legacy_order_header)) AS BIGINT)
UNION ALL
SELECT 'legacy_order_line' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE sol_sales_order_number IS NULL) AS BIGINT) AS violations FROM legacy_order_line
UNION ALL
SELECT 'legacy_order_line', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM legacy_order_line GROUP BY sol_sales_order_number)
UNION ALL
SELECT 'legacy_order_line', 'repeated_row', CAST((SELECT count(*) FROM legacy_order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM legacy_order_line)) AS BIGINT)
UNION ALL
SELECT 'ods_order_header' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE soh_source_header_id IS NULL) AS BIGINT) AS violations FROM ods_order_header
UNION ALL
SELECT 'ods_order_header', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM ods_order_header GROUP BY soh_source_header_id)
UNION ALL
SELECT 'ods_order_header', 'repeated_row', CAST((SELECT count(*) FROM ods_order_header) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ods_order_header)) AS BIGINT)
UNION ALL
SELECT 'ods_order_line' AS table_name, 'null_first_column' AS check_name, CAST(count(*) FILTER (WHERE sol_source_header_id IS NULL) AS BIGINT) AS violations FROM ods_order_line
UNION ALL
SELECT 'ods_order_line', 'repeated_first_column', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM ods_order_line GROUP BY sol_source_header_id)
UNION ALL
SELECT 'ods_order_line', 'repeated_row', CAST((SELECT count(*) FROM ods_order_line) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ods_order_line)) AS BIGINT)
UNION ALL
SELECT 'fact_shipments', 'orphan_order_info', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_order_info d WHERE d.doi_order_info_key = f.fs_order_info_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_billto', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_billto d WHERE d.dcb_customer_billto_key = f.fs_customer_billto_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_shipto', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_shipto d WHERE d.dcs_customer_shipto_key = f.fs_customer_shipto_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_job', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_job d WHERE d.dj_job_key = f.fs_job_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_product', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.dep_equipment_product_key = f.fs_product_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_personnel', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_sales_personnel d WHERE d.dscp_sales_channel_personnel_key = f.fs_sales_channel_personnel_key)
UNION ALL
SELECT 'fact_shipments', 'orphan_office', CAST(count(*) AS BIGINT) FROM fact_shipments f
WHERE NOT EXISTS (SELECT 1 FROM dim_sales_office d WHERE d.dsco_sales_channel_office_key = f.fs_sales_channel_office_key)
