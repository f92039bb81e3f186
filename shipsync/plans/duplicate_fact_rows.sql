WITH c AS (SELECT fs_shipments_key, count(*) AS copies FROM fact_shipments GROUP BY 1 HAVING count(*) > 1),
v AS (SELECT fs_shipments_key, count(*) AS variants FROM (SELECT DISTINCT * FROM fact_shipments) GROUP BY 1)
SELECT c.fs_shipments_key, c.copies, v.variants = 1 AS identical
FROM c JOIN v ON v.fs_shipments_key = c.fs_shipments_key
