SELECT min(sol_sales_order_number) AS ord, min(sol_sales_order_line_number) AS line, min(sol_tagging) AS tag
FROM legacy_order_line
WHERE lower(rtrim(sol_unit_of_measure, ' ')) = 'ea' AND sol_subtype IS NULL
GROUP BY lower(rtrim(sol_sales_order_number, ' ')), lower(rtrim(sol_sales_order_line_number, ' ')),
         lower(rtrim(sol_tagging, ' '))
