-- with: stg_products
WITH o AS (
SELECT DISTINCT dep_equipment_description AS name, dep_equipment_model AS productcode,
       dep_equipment_product_family AS dw_product_family__c, dep_equipment_product_line AS dw_product_line__c,
       dep_equipment_business_unit AS dw_product_business_unit__c, dep_equipment_product_class AS dw_product_class__c,
       dep_equipment_pcl_description AS dw_pcl_description__c, dep_active_date AS dw_active_date__c,
       dep_inactive_date AS dw_inactive_date__c, dep_equipment_product_key AS warehouse_id__c
FROM dim_product
WHERE dep_equipment_product_key IN (
  SELECT fs_product_key FROM fact_shipments WHERE fs_etl_load_date > TIMESTAMP '2026-11-20 00:00:00')
), n AS (SELECT * FROM stg_products)
SELECT coalesce(o.warehouse_id__c, n.warehouse_id__c) AS warehouse_id__c,
       CASE WHEN o.warehouse_id__c IS NULL THEN 'insert' WHEN n.warehouse_id__c IS NULL THEN 'delete' ELSE 'update' END AS change
FROM o FULL OUTER JOIN n ON o.warehouse_id__c = n.warehouse_id__c
WHERE o.warehouse_id__c IS NULL OR n.warehouse_id__c IS NULL
   OR (o.name, o.productcode, o.dw_product_family__c, o.dw_product_line__c, o.dw_product_business_unit__c, o.dw_product_class__c, o.dw_pcl_description__c, o.dw_active_date__c, o.dw_inactive_date__c) IS DISTINCT FROM (n.name, n.productcode, n.dw_product_family__c, n.dw_product_line__c, n.dw_product_business_unit__c, n.dw_product_class__c, n.dw_pcl_description__c, n.dw_active_date__c, n.dw_inactive_date__c)
