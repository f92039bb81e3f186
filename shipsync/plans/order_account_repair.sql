-- with: stg_accounts
WITH e AS (
  SELECT lower(rtrim(doi_sales_order_number, ' ')) AS o, lower(rtrim(dcb_oracle_customer_number, ' ')) AS c, *
  FROM fact_shipments
  JOIN dim_order_info ON doi_order_info_key = fs_order_info_key
  JOIN dim_billto ON dcb_customer_billto_key = fs_customer_billto_key
  WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00' AND fs_equipment = 1 AND fs_returned = 0
), lost AS (
  SELECT o, c, min(doi_sales_order_number) AS so_number, min(dcb_oracle_customer_number) AS customer_number, count(DISTINCT fs_shipments_key) AS shipments
  FROM e WHERE o NOT IN (SELECT o FROM e WHERE dcb_current_row = 1) GROUP BY 1, 2
)
SELECT so_number, customer_number, shipments,
       (SELECT max(dcb_customer_billto_key) FROM dim_billto WHERE dcb_current_row = 1 AND lower(rtrim(dcb_oracle_customer_number, ' ')) = c) AS current_billto_key,
       c IN (SELECT lower(rtrim(warehouse_id, ' ')) FROM stg_accounts) AS account_staged
FROM lost
