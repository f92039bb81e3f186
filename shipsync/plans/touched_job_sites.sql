-- with: eligible_shipments, job_address_keys
SELECT j.dj_job_key, j.dj_source, k.job_address_key, c.shipments
FROM dim_job j
JOIN job_address_keys k ON k.dj_job_key = j.dj_job_key
JOIN (SELECT fs_job_key, count(DISTINCT fs_shipments_key) AS shipments FROM eligible_shipments GROUP BY fs_job_key) c
  ON c.fs_job_key = j.dj_job_key
WHERE j.dj_current_row = 1
