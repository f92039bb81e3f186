-- The dimension after all changes of its feed.
SELECT * EXCLUDE (change_key)
FROM (SELECT DISTINCT * FROM shipto_changes) f
WHERE change_key = (SELECT max(change_key) FROM shipto_changes g WHERE g.dcs_customer_shipto_key = f.dcs_customer_shipto_key)
UNION ALL BY NAME
SELECT * FROM main.dim_shipto WHERE dcs_customer_shipto_key NOT IN (SELECT dcs_customer_shipto_key FROM shipto_changes)
