-- with: eligible_orders
SELECT o.so_number, h.soh_source_header_id
FROM eligible_orders o
LEFT JOIN ods_order_header h
  ON h.soh_active_record = 1 AND CAST(h.soh_order_number AS VARCHAR) = rtrim(o.so_number, ' ')
