-- with: stg_accounts, stg_addresses, stg_order_extract, stg_order_enriched, stg_orders, stg_products, stg_asset_extract, stg_assets
SELECT 'stg_accounts' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_accounts
UNION ALL
SELECT 'stg_addresses' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_addresses
UNION ALL
SELECT 'stg_order_extract' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_order_extract
UNION ALL
SELECT 'stg_order_enriched' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_order_enriched
UNION ALL
SELECT 'stg_orders' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_orders
UNION ALL
SELECT 'stg_products' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_products
UNION ALL
SELECT 'stg_asset_extract' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_asset_extract
UNION ALL
SELECT 'stg_assets' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS differing_rows FROM stg_assets
