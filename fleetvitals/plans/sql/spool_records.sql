SELECT site, snapshot, server, instance_name, db_name, kind, path, row_no,
       list(cell ORDER BY col_no) AS cells, list(num ORDER BY col_no) AS nums
FROM spool_table_scan JOIN bundle_catalog USING (path, kind) GROUP BY ALL
