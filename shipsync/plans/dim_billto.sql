-- The dimension after all changes of its feed.
SELECT * EXCLUDE (change_key)
FROM (SELECT DISTINCT * FROM billto_changes) f
WHERE change_key = (SELECT max(change_key) FROM billto_changes g WHERE g.dcb_customer_billto_key = f.dcb_customer_billto_key)
UNION ALL BY NAME
SELECT * FROM main.dim_billto WHERE dcb_customer_billto_key NOT IN (SELECT dcb_customer_billto_key FROM billto_changes)
