WITH logged AS (
    SELECT site, snapshot, instance_name, count(*) AS n_events FROM alert_notable_events GROUP BY ALL
), counted AS (
    SELECT c.*, coalesce(CASE WHEN status = 'MISSING' THEN 0 WHEN kind = 'alert' THEN n_events
                              WHEN kind IN ('crs', 'listener') THEN (status = 'PRESENT')::INT ELSE n END, 0) AS n_rows
    FROM artifact_coverage c LEFT JOIN parsed_row_counts USING (path) LEFT JOIN logged
    USING (site, snapshot, instance_name)
)
SELECT site, b.snapshot, c.snapshot AS source_snapshot, server, instance_name, kind,
       CASE WHEN path IS NULL THEN 'MISSING' WHEN n_rows = 0 THEN 'NO_DATA' ELSE 'OK' END AS status, n_rows,
       CASE WHEN n_rows = 0 THEN 'No Data Found.' END AS note
FROM counted c JOIN all_bundles b USING (site)
WHERE age = 1 AND (c.snapshot = b.snapshot
  OR (c.snapshot = prev_snapshot AND kind IN ('physical_size', 'logical_size')))
