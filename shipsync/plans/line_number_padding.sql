SELECT line_number,
       CASE WHEN 4 - length(rtrim(line_number, ' ')) >= 0
            THEN repeat('0', CAST(4 - length(rtrim(line_number, ' ')) AS INTEGER)) || line_number END AS padded
FROM (SELECT DISTINCT doi_sales_order_line_number AS line_number FROM dim_order_info)
