-- with: job_address_keys
WITH j AS (
  SELECT k.job_address_key AS key, d.dj_job_key, [upper(trim(d.dj_job_address_line1, ' ')), upper(trim(d.dj_job_address_line2, ' ')), upper(trim(d.dj_job_city, ' ')), upper(trim(d.dj_job_county, ' ')), upper(trim(d.dj_job_state_province_code, ' ')), upper(trim(d.dj_job_country_code, ' ')), upper(trim(d.dj_job_postal_code, ' '))] AS site
  FROM dim_job d JOIN job_address_keys k ON k.dj_job_key = d.dj_job_key
  WHERE k.job_address_key IS NOT NULL
)
SELECT min(key) AS job_address_key, count(*) AS jobs, count(DISTINCT key) AS spellings, count(DISTINCT site) AS sites
FROM j
GROUP BY lower(rtrim(key, ' '))
HAVING count(DISTINCT dj_job_key) >= 2
