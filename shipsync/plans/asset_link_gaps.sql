-- with: stg_assets
SELECT 'order' AS link, count(*) FILTER (WHERE order_warehouse_id IS NULL) AS missing, count(*) AS assets FROM stg_assets
UNION ALL
SELECT 'job_address', count(*) FILTER (WHERE job_address_warehouse_id IS NULL), count(*) FROM stg_assets
UNION ALL
SELECT 'tag', count(*) FILTER (WHERE tag IS NULL), count(*) FROM stg_assets
