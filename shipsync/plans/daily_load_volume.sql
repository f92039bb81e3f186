WITH r AS (SELECT CAST(fs_etl_load_date AS DATE) AS load_date, count(*) AS fact_rows FROM fact_shipments GROUP BY 1),
s AS (
  SELECT CAST(fs_etl_load_date AS DATE) AS load_date, count(DISTINCT fs_shipments_key) AS shipments,
         count(DISTINCT fs_shipments_key) FILTER (WHERE fs_equipment = 1 AND fs_returned = 0) AS equipment_shipments,
         count(DISTINCT fs_shipments_key) FILTER (
           WHERE fs_etl_load_date = CAST(CAST(fs_etl_load_date AS DATE) AS TIMESTAMP)) AS midnight_shipments
  FROM fact_shipments GROUP BY 1
)
SELECT r.load_date, r.fact_rows, s.shipments, s.equipment_shipments, s.midnight_shipments
FROM r JOIN s ON s.load_date = r.load_date
