-- with: eligible_shipments, rep_key_cleanup
WITH s AS (SELECT DISTINCT fs_shipments_key, fs_product_key, fs_job_key, fs_sales_channel_office_key,
                           fs_sales_channel_personnel_key FROM eligible_shipments)
SELECT 'product' AS sentinel, count(*) FILTER (WHERE fs_product_key = -1) AS shipments FROM s
UNION ALL
SELECT 'job', count(*) FILTER (WHERE fs_job_key = -1) FROM s
UNION ALL
SELECT 'office', count(*) FROM s JOIN dim_sales_office o ON o.dsco_sales_channel_office_key = s.fs_sales_channel_office_key
WHERE lower(rtrim(o.dsco_office_number, ' ')) = 'unknown'
UNION ALL
SELECT 'rep', count(*) FROM s JOIN rep_key_cleanup r ON r.dscp_sales_channel_personnel_key = s.fs_sales_channel_personnel_key
WHERE r.rep_key = ''
