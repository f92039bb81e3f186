SELECT source_label,
       CASE lower(rtrim(source_label, ' ')) WHEN 'erp107' THEN '1' WHEN 'erpr12' THEN '2' ELSE '0' END AS code,
       count(*) AS rows
FROM (SELECT dcb_source_orig AS source_label FROM dim_billto UNION ALL SELECT dj_source FROM dim_job)
GROUP BY source_label
