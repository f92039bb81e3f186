-- with: eligible_shipments
SELECT b.*
FROM dim_billto b
WHERE b.dcb_current_row = 1
  AND b.dcb_customer_billto_key IN (SELECT fs_customer_billto_key FROM eligible_shipments)
