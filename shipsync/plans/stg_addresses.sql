WITH b0 AS (
  SELECT CAST(dcb_oracle_address_key AS VARCHAR) AS oracle_address_key,
         CAST(dcb_oracle_address_key AS VARCHAR) AS warehouse_id,
         CASE lower(rtrim(dcb_source_orig, ' ')) WHEN 'erp107' THEN '1' WHEN 'erpr12' THEN '2' ELSE '0' END AS dw_source_system,
         replace(dcb_address_line1, '"', '""') AS address_1, replace(dcb_address_line2, '"', '""') AS address_2,
         replace(dcb_address_line3, '"', '""') AS address_3, replace(dcb_address_line4, '"', '""') AS address_4,
         replace(dcb_postal_code, '"', '""') AS postal_code, replace(dcb_city, '"', '""') AS city, replace(dcb_county, '"', '""') AS county,
         replace(dcb_state_province_code, '"', '""') AS state, replace(dcb_country_code, '"', '""') AS country,
         replace(dcb_oracle_customer_number, '"', '""') AS oracle_customer_number,
         replace(dcb_oracle_customer_number, '"', '""') AS oracle_entity_warehouse_key,
         replace(dcb_is_primary_billto, '"', '""') AS is_primary_bill_to, '0' AS equipment_address
  FROM dim_billto
  WHERE dcb_current_row = 1
    AND dcb_customer_billto_key IN (SELECT fs_customer_billto_key FROM fact_shipments WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00' AND fs_equipment = 1 AND fs_returned = 0)
), b AS (
SELECT min(oracle_address_key) AS oracle_address_key,
       min(warehouse_id) AS warehouse_id,
       min(dw_source_system) AS dw_source_system,
       min(address_1) AS address_1,
       min(address_2) AS address_2,
       min(address_3) AS address_3,
       min(address_4) AS address_4,
       min(postal_code) AS postal_code,
       min(city) AS city,
       min(county) AS county,
       min(state) AS state,
       min(country) AS country,
       min(oracle_customer_number) AS oracle_customer_number,
       min(oracle_entity_warehouse_key) AS oracle_entity_warehouse_key,
       min(is_primary_bill_to) AS is_primary_bill_to,
       min(equipment_address) AS equipment_address
FROM b0
GROUP BY lower(rtrim(oracle_address_key, ' ')),
         lower(rtrim(warehouse_id, ' ')),
         lower(rtrim(dw_source_system, ' ')),
         lower(rtrim(address_1, ' ')),
         lower(rtrim(address_2, ' ')),
         lower(rtrim(address_3, ' ')),
         lower(rtrim(address_4, ' ')),
         lower(rtrim(postal_code, ' ')),
         lower(rtrim(city, ' ')),
         lower(rtrim(county, ' ')),
         lower(rtrim(state, ' ')),
         lower(rtrim(country, ' ')),
         lower(rtrim(oracle_customer_number, ' ')),
         lower(rtrim(oracle_entity_warehouse_key, ' ')),
         lower(rtrim(is_primary_bill_to, ' ')),
         lower(rtrim(equipment_address, ' '))
), j0 AS (
  SELECT replace(upper(trim(dj_job_address_line1, ' ')), '"', '""') AS address_1, replace(upper(trim(dj_job_address_line2, ' ')), '"', '""') AS address_2,
         replace(upper(trim(dj_job_city, ' ')), '"', '""') AS city, replace(upper(trim(dj_job_county, ' ')), '"', '""') AS county,
         replace(upper(trim(dj_job_state_province_code, ' ')), '"', '""') AS state, replace(upper(trim(dj_job_country_code, ' ')), '"', '""') AS country,
         replace(upper(trim(dj_job_postal_code, ' ')), '"', '""') AS postal_code,
         replace('J-' || trim(dj_job_address_line1, ' ') || trim(dj_job_address_line2, ' ') || trim(dj_job_city, ' ') || trim(dj_job_county, ' ') || trim(dj_job_state_province_code, ' ') || trim(dj_job_country_code, ' ') || trim(dj_job_postal_code, ' '), '"', '""') AS warehouse_id,
         CASE lower(rtrim(dj_source, ' ')) WHEN 'erp107' THEN '1' WHEN 'erpr12' THEN '2' ELSE '0' END AS dw_source_system, '1' AS equipment_address
  FROM dim_job
  WHERE dj_current_row = 1 AND dj_job_key IN (SELECT fs_job_key FROM fact_shipments WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00' AND fs_equipment = 1 AND fs_returned = 0)
), j AS (
SELECT min(address_1) AS address_1,
       min(address_2) AS address_2,
       min(city) AS city,
       min(county) AS county,
       min(state) AS state,
       min(country) AS country,
       min(postal_code) AS postal_code,
       min(warehouse_id) AS warehouse_id,
       min(dw_source_system) AS dw_source_system,
       min(equipment_address) AS equipment_address
FROM j0
GROUP BY lower(rtrim(address_1, ' ')),
         lower(rtrim(address_2, ' ')),
         lower(rtrim(city, ' ')),
         lower(rtrim(county, ' ')),
         lower(rtrim(state, ' ')),
         lower(rtrim(country, ' ')),
         lower(rtrim(postal_code, ' ')),
         lower(rtrim(warehouse_id, ' ')),
         lower(rtrim(dw_source_system, ' ')),
         lower(rtrim(equipment_address, ' '))
), u AS (
  SELECT oracle_address_key, warehouse_id, dw_source_system, address_1, address_2, address_3, address_4, postal_code, city, county, state, country, oracle_customer_number, oracle_entity_warehouse_key, is_primary_bill_to, equipment_address FROM b
  UNION ALL
  SELECT NULL, warehouse_id, dw_source_system, address_1, address_2, NULL, NULL, postal_code, city, county, state,
         country, NULL, NULL, NULL, equipment_address
  FROM j
)
SELECT oracle_address_key, warehouse_id, dw_source_system, address_1, address_2, address_3, address_4, postal_code, city, county, state, country, oracle_customer_number, oracle_entity_warehouse_key, is_primary_bill_to, equipment_address, CAST(NULL AS VARCHAR) AS owner_account_name,
       row_number() OVER (ORDER BY equipment_address NULLS FIRST, oracle_address_key NULLS FIRST, warehouse_id NULLS FIRST, dw_source_system NULLS FIRST, address_1 NULLS FIRST, address_2 NULLS FIRST, address_3 NULLS FIRST, address_4 NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST, county NULLS FIRST, state NULLS FIRST, country NULLS FIRST, oracle_customer_number NULLS FIRST, oracle_entity_warehouse_key NULLS FIRST, is_primary_bill_to NULLS FIRST) AS id,
       CAST(NULL AS VARCHAR) AS job_owner_key, CAST(NULL AS VARCHAR) AS job_contractor_owner_key
FROM u
