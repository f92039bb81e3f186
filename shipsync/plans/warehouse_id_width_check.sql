-- with: stg_accounts, stg_addresses
SELECT DISTINCT * FROM (
  SELECT 'stg_accounts' AS table_name, 'warehouse_id' AS column_name, warehouse_id AS value, CAST(length(warehouse_id) AS INTEGER) AS length
  FROM stg_accounts WHERE length(warehouse_id) > 244
  UNION ALL
  SELECT 'stg_addresses' AS table_name, 'oracle_address_key' AS column_name, oracle_address_key AS value, CAST(length(oracle_address_key) AS INTEGER) AS length
  FROM stg_addresses WHERE length(oracle_address_key) > 32
  UNION ALL
  SELECT 'stg_addresses' AS table_name, 'warehouse_id' AS column_name, warehouse_id AS value, CAST(length(warehouse_id) AS INTEGER) AS length
  FROM stg_addresses WHERE length(warehouse_id) > 255
  UNION ALL
  SELECT 'stg_addresses' AS table_name, 'owner_account_name' AS column_name, owner_account_name AS value, CAST(length(owner_account_name) AS INTEGER) AS length
  FROM stg_addresses WHERE length(owner_account_name) > 255
  UNION ALL
  SELECT 'stg_addresses' AS table_name, 'job_owner_key' AS column_name, job_owner_key AS value, CAST(length(job_owner_key) AS INTEGER) AS length
  FROM stg_addresses WHERE length(job_owner_key) > 255
  UNION ALL
  SELECT 'stg_addresses' AS table_name, 'job_contractor_owner_key' AS column_name, job_contractor_owner_key AS value, CAST(length(job_contractor_owner_key) AS INTEGER) AS length
  FROM stg_addresses WHERE length(job_contractor_owner_key) > 255
)
