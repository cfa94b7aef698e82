WITH sizes AS (
    SELECT site, snapshot, db_name, replace(c.kind, '_size', '') AS measure, first(num ORDER BY path) AS gb
    FROM bundle_catalog c LEFT JOIN (SELECT * FROM spool_table_scan WHERE row_no = 1 AND col_no = 1) USING (path)
    WHERE c.kind IN ('physical_size', 'logical_size') GROUP BY ALL
), paired AS (
    SELECT site, snapshot, db_name, measure, prev_snapshot, gb AS cur_gb, prev_gb, gb - prev_gb AS delta_gb,
           CASE WHEN delta_gb IS NULL THEN NULL WHEN prev_gb = 0 THEN 0 ELSE delta_gb / prev_gb * 100 END AS pct
    FROM (SELECT *, unnest(['physical', 'logical']) AS measure FROM bundle_databases)
    LEFT JOIN sizes USING (site, snapshot, db_name, measure)
    LEFT JOIN (SELECT site, snapshot AS prev_snapshot, db_name, measure, gb AS prev_gb FROM sizes)
    USING (site, prev_snapshot, db_name, measure)
)
SELECT *, round(abs(pct)::DECIMAL(38, 10), 2) || if(pct >= 0, '% Increase', '% Decrease') AS label FROM paired
