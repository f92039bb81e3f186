-- with: stg_order_extract, stg_accounts, stg_addresses
SELECT x.dw_order_info_key, x.so_number,
       CASE WHEN a.k IS NOT NULL THEN x.billto_cust_warehouse_id END AS billto_cust_warehouse_id,
       CASE WHEN j.k IS NOT NULL THEN x.job_addr_warehouse_id END AS job_addr_warehouse_id
FROM stg_order_extract x
LEFT JOIN (SELECT DISTINCT lower(rtrim(warehouse_id, ' ')) AS k FROM stg_accounts) a
  ON a.k = lower(rtrim(x.billto_cust_warehouse_id, ' '))
LEFT JOIN (SELECT DISTINCT lower(rtrim(warehouse_id, ' ')) AS k FROM stg_addresses) j
  ON j.k = lower(rtrim(x.job_addr_warehouse_id, ' '))
