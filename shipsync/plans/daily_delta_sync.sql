-- with: stg_accounts@2026-11-30, stg_accounts@2026-12-01, stg_addresses@2026-11-30, stg_addresses@2026-12-01, stg_orders@2026-11-30, stg_orders@2026-12-01, stg_products@2026-11-30, stg_products@2026-12-01, stg_assets@2026-11-30, stg_assets@2026-12-01
WITH old AS (
  SELECT 'stg_accounts' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM (SELECT * EXCLUDE (id) FROM "stg_accounts@2026-11-30") t
  UNION ALL SELECT 'stg_addresses' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM (SELECT * EXCLUDE (id) FROM "stg_addresses@2026-11-30") t
  UNION ALL SELECT 'stg_orders' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_orders@2026-11-30" t
  UNION ALL SELECT 'stg_products' AS table_name, warehouse_id__c::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_products@2026-11-30" t
  UNION ALL SELECT 'stg_assets' AS table_name, dw_shipments_key::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_assets@2026-11-30" t
), new AS (
  SELECT 'stg_accounts' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM (SELECT * EXCLUDE (id) FROM "stg_accounts@2026-12-01") t
  UNION ALL SELECT 'stg_addresses' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM (SELECT * EXCLUDE (id) FROM "stg_addresses@2026-12-01") t
  UNION ALL SELECT 'stg_orders' AS table_name, warehouse_id::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_orders@2026-12-01" t
  UNION ALL SELECT 'stg_products' AS table_name, warehouse_id__c::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_products@2026-12-01" t
  UNION ALL SELECT 'stg_assets' AS table_name, dw_shipments_key::VARCHAR AS key, to_json(t)::VARCHAR AS body FROM "stg_assets@2026-12-01" t
), o AS (
  SELECT table_name, lower(rtrim(key, ' ')) AS key, string_agg(DISTINCT body, chr(10) ORDER BY body) AS bodies FROM old WHERE key IS NOT NULL GROUP BY 1, 2
), n AS (
  SELECT table_name, lower(rtrim(key, ' ')) AS key, string_agg(DISTINCT body, chr(10) ORDER BY body) AS bodies FROM new WHERE key IS NOT NULL GROUP BY 1, 2
), counts AS (
  SELECT table_name,
         count(*) FILTER (o.bodies IS NULL) AS inserted,
         count(*) FILTER (o.bodies <> n.bodies) AS updated,
         count(*) FILTER (n.bodies IS NULL) AS expired,
         count(*) FILTER (o.bodies = n.bodies) AS unchanged
  FROM o FULL JOIN n USING (table_name, key)
  GROUP BY table_name
)
SELECT *, (SELECT count(*) FROM new WHERE new.table_name = counts.table_name AND key IS NULL) AS without_id
FROM counts
