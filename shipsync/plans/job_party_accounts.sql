WITH accounts AS (
  SELECT DISTINCT lower(regexp_replace(dcb_customer_name, '[^\p{L}\p{N}]', '', 'g')) AS company, dcb_oracle_customer_number AS account, trim(dcb_customer_name, ' ') AS name
  FROM dim_billto WHERE dcb_current_row = 1
), jobs AS (
  SELECT dj_job_key, lower(regexp_replace(dj_owner_name, '[^\p{L}\p{N}]', '', 'g')) AS owner, lower(regexp_replace(dj_general_contractor_name, '[^\p{L}\p{N}]', '', 'g')) AS contractor
  FROM dim_job WHERE dj_current_row = 1
), o AS (
  SELECT dj_job_key, count(DISTINCT account) AS matches, min(account) AS account, min(name) AS name
  FROM jobs LEFT JOIN accounts ON company = owner AND company <> '' GROUP BY 1
), c AS (
  SELECT dj_job_key, count(DISTINCT account) AS matches, min(account) AS account
  FROM jobs LEFT JOIN accounts ON company = contractor AND company <> '' GROUP BY 1
)
SELECT dj_job_key,
       CASE WHEN o.matches = 1 THEN o.account END AS job_owner_key,
       CASE WHEN o.matches = 1 THEN o.name END AS owner_account_name,
       o.matches AS owner_matches,
       CASE WHEN c.matches = 1 THEN c.account END AS job_contractor_owner_key,
       c.matches AS contractor_matches
FROM o JOIN c USING (dj_job_key)
