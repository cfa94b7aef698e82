SELECT site, snapshot, CASE age WHEN 1 THEN 'current' ELSE 'previous' END AS recency, n_files
FROM all_bundles WHERE age <= 2
