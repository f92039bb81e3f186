SELECT dscp_sales_channel_personnel_key, rep_number,
       CASE WHEN k LIKE '0-%' OR lower(k) LIKE '%unknown' THEN '' ELSE k END AS rep_key
FROM (
  SELECT dscp_sales_channel_personnel_key, CAST(dscp_personnel_id AS VARCHAR) AS rep_number,
         CAST(dscp_personnel_id AS VARCHAR) || '-' || dscp_office_number AS k
  FROM dim_sales_personnel
)
