-- with: stg_orders@2026-11-30, stg_orders@2026-12-01
WITH o AS (
  SELECT lower(rtrim(warehouse_id, ' ')) AS key, min(warehouse_id) AS spelling, count(*) AS n, string_agg(to_json(t)::VARCHAR, chr(10) ORDER BY to_json(t)::VARCHAR) AS bodies
  FROM "stg_orders@2026-11-30" t WHERE warehouse_id IS NOT NULL GROUP BY 1
), n AS (
  SELECT lower(rtrim(warehouse_id, ' ')) AS key, min(warehouse_id) AS spelling, count(*) AS n, string_agg(to_json(t)::VARCHAR, chr(10) ORDER BY to_json(t)::VARCHAR) AS bodies
  FROM "stg_orders@2026-12-01" t WHERE warehouse_id IS NOT NULL GROUP BY 1
)
SELECT least(o.spelling, n.spelling) AS warehouse_id,
       CASE WHEN o.key IS NULL THEN 'insert' WHEN n.key IS NULL THEN 'expired' ELSE 'update' END AS change,
       coalesce(o.n, 0) AS old_rows, coalesce(n.n, 0) AS new_rows
FROM o FULL JOIN n USING (key)
WHERE o.bodies IS DISTINCT FROM n.bodies
