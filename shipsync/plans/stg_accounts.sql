WITH r AS (
  SELECT 'RT-ACCOUNT' AS recordtypeid,
         CASE WHEN trim(dcb_customer_name, ' ') = '' THEN dcb_oracle_customer_number
              ELSE trim(dcb_customer_name, ' ') END AS name,
         dcb_phone AS phone, dcb_phone2 AS phone2, dcb_email AS email,
         dcb_oracle_customer_number AS oracle_customer_number,
         CASE lower(rtrim(dcb_source_orig, ' ')) WHEN 'erp107' THEN '1' WHEN 'erpr12' THEN '2' ELSE '0' END AS dw_source_system,
         dcb_oracle_customer_number AS warehouse_id
  FROM dim_billto
  WHERE dcb_current_row = 1
    AND dcb_customer_billto_key IN (SELECT fs_customer_billto_key FROM fact_shipments WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00' AND fs_equipment = 1 AND fs_returned = 0)
), d AS (
SELECT min(recordtypeid) AS recordtypeid,
       min(name) AS name,
       min(phone) AS phone,
       min(phone2) AS phone2,
       min(email) AS email,
       min(oracle_customer_number) AS oracle_customer_number,
       min(dw_source_system) AS dw_source_system,
       min(warehouse_id) AS warehouse_id
FROM r
GROUP BY lower(rtrim(recordtypeid, ' ')),
         lower(rtrim(name, ' ')),
         lower(rtrim(phone, ' ')),
         lower(rtrim(phone2, ' ')),
         lower(rtrim(email, ' ')),
         lower(rtrim(oracle_customer_number, ' ')),
         lower(rtrim(dw_source_system, ' ')),
         lower(rtrim(warehouse_id, ' '))
)
SELECT *, row_number() OVER (ORDER BY recordtypeid NULLS FIRST, name NULLS FIRST, phone NULLS FIRST, phone2 NULLS FIRST, email NULLS FIRST, oracle_customer_number NULLS FIRST, dw_source_system NULLS FIRST, warehouse_id NULLS FIRST) AS id
FROM d
