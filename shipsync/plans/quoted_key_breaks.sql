-- with: eligible_shipments, job_address_keys
SELECT o.doi_sales_order_number AS so_number, k.job_address_key, count(*) AS shipments
FROM (SELECT DISTINCT fs_shipments_key, fs_order_info_key, fs_job_key FROM eligible_shipments) e
JOIN dim_order_info o ON o.doi_order_info_key = e.fs_order_info_key
JOIN dim_job j ON j.dj_job_key = e.fs_job_key AND j.dj_current_row = 1
JOIN job_address_keys k ON k.dj_job_key = j.dj_job_key
WHERE k.job_address_key LIKE '%"%'
GROUP BY 1, 2
