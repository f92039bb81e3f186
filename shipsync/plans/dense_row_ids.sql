-- with: eligible_shipments
SELECT fs_shipments_key, row_number() OVER (ORDER BY fs_etl_load_date, fs_shipments_key) AS row_id
FROM (SELECT DISTINCT fs_shipments_key, fs_etl_load_date FROM eligible_shipments)
