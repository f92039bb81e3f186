-- with: eligible_shipments
WITH s AS (SELECT DISTINCT fs_shipments_key, fs_customer_billto_key FROM eligible_shipments),
c AS (
  SELECT b.dcb_oracle_customer_number AS customer_number, count(*) AS shipments
  FROM s JOIN dim_billto b ON b.dcb_customer_billto_key = s.fs_customer_billto_key
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY shipments DESC, customer_number) AS INTEGER) AS rank, customer_number, shipments,
       shipments / (SELECT count(*) FROM s) AS share
FROM c
ORDER BY shipments DESC, customer_number
LIMIT 10
