-- The dimension after all changes of its feed.
SELECT * EXCLUDE (change_key)
FROM (SELECT DISTINCT * FROM job_changes) f
WHERE change_key = (SELECT max(change_key) FROM job_changes g WHERE g.dj_job_key = f.dj_job_key)
UNION ALL BY NAME
SELECT * FROM main.dim_job WHERE dj_job_key NOT IN (SELECT dj_job_key FROM job_changes)
