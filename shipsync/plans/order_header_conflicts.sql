-- with: eligible_orders
WITH g AS (
  SELECT lower(rtrim(soh_sales_order_number, ' ')) AS k, min(soh_sales_order_number) AS so_number, count(*) AS headers,
         count(DISTINCT soh_customer_po_number) AS customer_pos,
         count(DISTINCT CAST(soh_order_entry_date AS DATE)) AS entry_dates
  FROM legacy_order_header
  GROUP BY 1
  HAVING count(*) >= 2
)
SELECT so_number, headers, customer_pos, entry_dates,
       EXISTS (SELECT 1 FROM eligible_orders o WHERE lower(rtrim(o.so_number, ' ')) = g.k) AS shipped
FROM g
