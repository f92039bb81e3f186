WITH s AS (SELECT DISTINCT fs_shipments_key, fs_shipdate_key, fs_etl_load_date FROM fact_shipments),
d AS (
  SELECT CAST(fs_etl_load_date AS DATE) AS load_date,
         date_diff('day', CAST(TRY_STRPTIME(CAST(fs_shipdate_key AS VARCHAR), '%Y%m%d') AS DATE),
                   CAST(fs_etl_load_date AS DATE)) AS lag_days
  FROM s
)
SELECT load_date, count(*) AS late_shipments, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM d WHERE lag_days > 7
GROUP BY load_date
