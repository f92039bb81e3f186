SELECT 'fact_shipments' AS table_name, count(*) AS rows_read FROM fact_shipments
UNION ALL
SELECT 'dim_billto' AS table_name, count(*) AS rows_read FROM dim_billto
UNION ALL
SELECT 'dim_shipto' AS table_name, count(*) AS rows_read FROM dim_shipto
UNION ALL
SELECT 'dim_job' AS table_name, count(*) AS rows_read FROM dim_job
UNION ALL
SELECT 'dim_order_info' AS table_name, count(*) AS rows_read FROM dim_order_info
UNION ALL
SELECT 'dim_product' AS table_name, count(*) AS rows_read FROM dim_product
UNION ALL
SELECT 'dim_sales_personnel' AS table_name, count(*) AS rows_read FROM dim_sales_personnel
UNION ALL
SELECT 'dim_sales_office' AS table_name, count(*) AS rows_read FROM dim_sales_office
UNION ALL
SELECT 'legacy_order_header' AS table_name, count(*) AS rows_read FROM legacy_order_header
UNION ALL
SELECT 'legacy_order_line' AS table_name, count(*) AS rows_read FROM legacy_order_line
UNION ALL
SELECT 'ods_order_header' AS table_name, count(*) AS rows_read FROM ods_order_header
UNION ALL
SELECT 'ods_order_line' AS table_name, count(*) AS rows_read FROM ods_order_line
