SELECT site, snapshot, 'instance_folder' AS input, server || '/' || instance_name AS name, count(*) AS n_items
FROM bundle_catalog WHERE instance_name IS NOT NULL AND db_name IS NULL GROUP BY ALL
UNION ALL
SELECT site, snapshot, 'review_sheet', sheet_name, count(*) FROM alert_reviews r
WHERE NOT EXISTS (SELECT 1 FROM topology t WHERE t.site = r.site AND upper(instance_name) = sheet_name) GROUP BY ALL
