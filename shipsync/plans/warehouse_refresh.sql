-- with: dim_billto, dim_shipto, dim_job
SELECT 'fact_shipments' AS table_name,
       count(DISTINCT fs_shipments_key) FILTER (fs_etl_load_date < TIMESTAMP '2026-12-01 00:00:00') AS rows_before,
       count(DISTINCT fs_shipments_key) FILTER (fs_etl_load_date >= TIMESTAMP '2026-12-01 00:00:00') AS inserted,
       0 AS updated, count(DISTINCT fs_shipments_key) AS rows_after
FROM fact_shipments
UNION ALL
SELECT 'dim_billto', (SELECT count(*) FROM main.dim_billto), count(*) FILTER (o.dcb_customer_billto_key IS NULL),
       count(*) FILTER (o.dcb_customer_billto_key IS NOT NULL AND to_json(o)::VARCHAR <> to_json(n)::VARCHAR), count(*)
FROM dim_billto n LEFT JOIN (SELECT * FROM main.dim_billto) o ON o.dcb_customer_billto_key = n.dcb_customer_billto_key
UNION ALL
SELECT 'dim_shipto', (SELECT count(*) FROM main.dim_shipto), count(*) FILTER (o.dcs_customer_shipto_key IS NULL),
       count(*) FILTER (o.dcs_customer_shipto_key IS NOT NULL AND to_json(o)::VARCHAR <> to_json(n)::VARCHAR), count(*)
FROM dim_shipto n LEFT JOIN (SELECT * FROM main.dim_shipto) o ON o.dcs_customer_shipto_key = n.dcs_customer_shipto_key
UNION ALL
SELECT 'dim_job', (SELECT count(*) FROM main.dim_job), count(*) FILTER (o.dj_job_key IS NULL),
       count(*) FILTER (o.dj_job_key IS NOT NULL AND to_json(o)::VARCHAR <> to_json(n)::VARCHAR), count(*)
FROM dim_job n LEFT JOIN (SELECT * FROM main.dim_job) o ON o.dj_job_key = n.dj_job_key
