-- with: eligible_orders
SELECT DISTINCT o.so_number, CAST(h.soh_entered_date AS DATE) AS ods_date, CAST(l.soh_order_entry_date AS DATE) AS legacy_date,
       strftime(coalesce(CAST(h.soh_entered_date AS DATE), CAST(l.soh_order_entry_date AS DATE)), '%Y-%m-%d') AS order_entry_date
FROM eligible_orders o
LEFT JOIN ods_order_header h
  ON h.soh_active_record = 1 AND CAST(h.soh_order_number AS VARCHAR) = rtrim(o.so_number, ' ')
LEFT JOIN legacy_order_header l ON lower(rtrim(l.soh_sales_order_number, ' ')) = lower(rtrim(o.so_number, ' '))
