WITH n AS (
  SELECT DISTINCT doi_sales_order_number AS so_number FROM dim_order_info
  WHERE regexp_full_match(doi_sales_order_number, '[0-9]+ *')
), a AS (SELECT soh_order_number FROM ods_order_header WHERE soh_active_record = 1)
SELECT DISTINCT n.so_number, a.soh_order_number
FROM n JOIN a ON CAST(rtrim(n.so_number, ' ') AS DECIMAL(38, 0)) = CAST(a.soh_order_number AS DECIMAL(38, 0))
WHERE NOT EXISTS (SELECT 1 FROM a a2 WHERE CAST(a2.soh_order_number AS VARCHAR) = rtrim(n.so_number, ' '))
