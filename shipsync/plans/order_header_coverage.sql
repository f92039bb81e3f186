-- with: eligible_orders
WITH c AS (
  SELECT o.so_number,
         EXISTS (SELECT 1 FROM ods_order_header h
                 WHERE h.soh_active_record = 1 AND CAST(h.soh_order_number AS VARCHAR) = rtrim(o.so_number, ' ')) AS has_ods,
         EXISTS (SELECT 1 FROM legacy_order_header l
                 WHERE lower(rtrim(l.soh_sales_order_number, ' ')) = lower(rtrim(o.so_number, ' '))) AS has_leg
  FROM eligible_orders o
), k AS (SELECT * FROM (VALUES ('both'), ('legacy'), ('ods'), ('none')) t(category))
SELECT k.category, count(c.so_number) AS orders
FROM k LEFT JOIN c
  ON k.category = CASE WHEN has_ods AND has_leg THEN 'both' WHEN has_leg THEN 'legacy' WHEN has_ods THEN 'ods' ELSE 'none' END
GROUP BY k.category
