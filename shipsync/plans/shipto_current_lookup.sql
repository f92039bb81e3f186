-- with: eligible_shipments
SELECT e.fs_shipments_key, e.fs_customer_shipto_key, s.dcs_customer_name AS shipto_customer_name
FROM eligible_shipments e
LEFT JOIN dim_shipto s ON s.dcs_customer_shipto_key = e.fs_customer_shipto_key AND s.dcs_current_row = 1
