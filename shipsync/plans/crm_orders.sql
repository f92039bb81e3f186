-- with: stg_order_enriched, stg_orders
SELECT *, count(*) OVER (PARTITION BY lower(rtrim(warehouse_id, ' '))) AS staged_rows
FROM stg_orders
QUALIFY row_number() OVER (PARTITION BY lower(rtrim(warehouse_id, ' ')) ORDER BY order_entry_date DESC NULLS LAST, go_number DESC NULLS LAST, so_number DESC NULLS LAST, warehouse_id DESC NULLS LAST, owner_name DESC NULLS LAST, owner_phone DESC NULLS LAST, owner_contact DESC NULLS LAST, job_owner_address_1 DESC NULLS LAST, job_owner_address_2 DESC NULLS LAST, job_owner_city DESC NULLS LAST, job_owner_state DESC NULLS LAST, job_owner_postal_code DESC NULLS LAST, general_contractor_name DESC NULLS LAST, general_contractor_phone DESC NULLS LAST, dj_general_contractor_address_line1 DESC NULLS LAST, dj_general_contractor_address_line2 DESC NULLS LAST, dj_general_contractor_city DESC NULLS LAST, dj_general_contractor_state_province_code DESC NULLS LAST, dj_general_contractor_postal_code DESC NULLS LAST, customer_po DESC NULLS LAST, rep_po DESC NULLS LAST, order_entry_date DESC NULLS LAST, dcw_sales_office_number DESC NULLS LAST, dw_source_system DESC NULLS LAST, dcw_sales_rep_key DESC NULLS LAST, dcw_sales_rep_number DESC NULLS LAST, job_name DESC NULLS LAST, billto_cust_warehouse_id DESC NULLS LAST, billto_addr_warehouse_id DESC NULLS LAST, vertical_market DESC NULLS LAST, tools_job_number DESC NULLS LAST, job_addr_warehouse_id DESC NULLS LAST) = 1
