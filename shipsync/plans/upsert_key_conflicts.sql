-- with: stg_accounts, stg_addresses, stg_orders, stg_products, stg_assets
SELECT 'stg_accounts' AS table_name, warehouse_id AS external_id, count(*) AS rows
FROM stg_accounts WHERE warehouse_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_addresses', warehouse_id, count(*) FROM stg_addresses WHERE warehouse_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_orders', warehouse_id, count(*) FROM stg_orders WHERE warehouse_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_products', CAST(warehouse_id__c AS VARCHAR), count(*) FROM stg_products
WHERE warehouse_id__c IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'stg_assets', dw_shipments_key, count(*) FROM stg_assets WHERE dw_shipments_key IS NOT NULL GROUP BY 2 HAVING count(*) > 1
