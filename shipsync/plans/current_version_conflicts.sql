SELECT dcb_oracle_customer_number AS customer_number, count(*) AS versions,
       count(*) FILTER (WHERE dcb_current_row = 1) AS current_versions
FROM dim_billto
GROUP BY 1
HAVING count(*) FILTER (WHERE dcb_current_row = 1) <> 1
