WITH RECURSIVE accounts AS (
  SELECT dcb_oracle_customer_number AS account, lower(regexp_replace(dcb_customer_name, '[^\p{L}\p{N}]', '', 'g')) AS name, lower(trim(dcb_email, ' ')) AS email
  FROM dim_billto WHERE dcb_current_row = 1
), links AS (
  SELECT DISTINCT a.account AS a, b.account AS b FROM accounts a JOIN accounts b ON a.name = b.name AND a.name <> ''
  UNION SELECT DISTINCT a.account, b.account FROM accounts a JOIN accounts b ON a.email = b.email AND a.email <> ''
), reached AS (
  SELECT DISTINCT account AS start, account AS account FROM accounts
  UNION
  SELECT start, b FROM reached JOIN links ON a = account
), groups AS (
  SELECT start AS customer_number, min(account) AS group_id FROM reached GROUP BY 1
)
SELECT customer_number, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM groups
