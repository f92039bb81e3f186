-- with: eligible_shipments
SELECT DISTINCT doi_sales_order_number AS so_number
FROM dim_order_info
WHERE doi_order_info_key IN (SELECT fs_order_info_key FROM eligible_shipments)
