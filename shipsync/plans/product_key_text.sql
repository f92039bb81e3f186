SELECT fs_product_key, replace(CAST(fs_product_key AS VARCHAR), '-1', '') AS product_key_text, count(*) AS shipments
FROM fact_shipments
GROUP BY fs_product_key
