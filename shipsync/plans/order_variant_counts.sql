-- with: stg_orders
SELECT so_number, count(*) AS variants, count(DISTINCT customer_po) AS customer_pos,
       count(DISTINCT order_entry_date) AS entry_dates
FROM stg_orders
GROUP BY so_number
HAVING count(*) > 1
