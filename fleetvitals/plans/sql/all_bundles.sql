SELECT site, snapshot, count(*) AS n_files,
       lag(snapshot) OVER (PARTITION BY site ORDER BY snapshot) AS prev_snapshot,
       row_number() OVER (PARTITION BY site ORDER BY snapshot DESC) AS age
FROM bundle_catalog GROUP BY site, snapshot
