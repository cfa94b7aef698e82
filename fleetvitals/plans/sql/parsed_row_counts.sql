SELECT path, count(DISTINCT row_no) AS n FROM spool_table_scan GROUP BY path
UNION ALL SELECT path, count(*) FROM awr_table_scan GROUP BY path
UNION ALL SELECT path, count(*) FROM fs_usage_scan JOIN bundle_catalog USING (site, snapshot, server)
          WHERE kind = 'fs' GROUP BY path
