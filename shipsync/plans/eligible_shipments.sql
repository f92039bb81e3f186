SELECT DISTINCT *
FROM fact_shipments
WHERE fs_etl_load_date > TIMESTAMP '2026-11-21 00:00:00' AND fs_equipment = 1 AND fs_returned = 0
