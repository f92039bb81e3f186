-- with: eligible_shipments, legacy_tag_candidates
WITH s AS (
  SELECT e.fs_shipments_key, o.doi_sales_order_number AS so,
         CASE WHEN 4 - length(rtrim(o.doi_sales_order_line_number, ' ')) >= 0
              THEN repeat('0', CAST(4 - length(rtrim(o.doi_sales_order_line_number, ' ')) AS INTEGER))
                   || o.doi_sales_order_line_number END AS padded
  FROM (SELECT DISTINCT fs_shipments_key, fs_order_info_key FROM eligible_shipments) e
  JOIN dim_order_info o ON o.doi_order_info_key = e.fs_order_info_key
)
SELECT s.fs_shipments_key, c.line AS legacy_line, c.tag, c.ord IS NOT NULL AS matched
FROM s
LEFT JOIN legacy_tag_candidates c
  ON lower(rtrim(c.ord, ' ')) = lower(rtrim(s.so, ' '))
 AND (c.line IS NULL OR lower(rtrim(substring(c.line, 1, 4), ' ')) = lower(rtrim(s.padded, ' ')))
