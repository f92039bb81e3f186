-- with: eligible_shipments
WITH s AS (SELECT DISTINCT fs_shipments_key, fs_customer_billto_key, fs_customer_shipto_key, fs_job_key
           FROM eligible_shipments)
SELECT 'billto' AS dimension,
       count(*) FILTER (WHERE d.dcb_customer_billto_key IS NOT NULL AND d.dcb_current_row IS DISTINCT FROM 1) AS stale_shipments,
       count(*) FILTER (WHERE d.dcb_current_row = 1) AS current_shipments,
       count(*) FILTER (WHERE d.dcb_customer_billto_key IS NULL) AS missing_shipments
FROM s LEFT JOIN dim_billto d ON d.dcb_customer_billto_key = s.fs_customer_billto_key
UNION ALL
SELECT 'shipto' AS dimension,
       count(*) FILTER (WHERE d.dcs_customer_shipto_key IS NOT NULL AND d.dcs_current_row IS DISTINCT FROM 1) AS stale_shipments,
       count(*) FILTER (WHERE d.dcs_current_row = 1) AS current_shipments,
       count(*) FILTER (WHERE d.dcs_customer_shipto_key IS NULL) AS missing_shipments
FROM s LEFT JOIN dim_shipto d ON d.dcs_customer_shipto_key = s.fs_customer_shipto_key
UNION ALL
SELECT 'job' AS dimension,
       count(*) FILTER (WHERE d.dj_job_key IS NOT NULL AND d.dj_current_row IS DISTINCT FROM 1) AS stale_shipments,
       count(*) FILTER (WHERE d.dj_current_row = 1) AS current_shipments,
       count(*) FILTER (WHERE d.dj_job_key IS NULL) AS missing_shipments
FROM s LEFT JOIN dim_job d ON d.dj_job_key = s.fs_job_key
