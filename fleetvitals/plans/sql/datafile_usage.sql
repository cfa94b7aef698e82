WITH measured AS (
    SELECT f.*, f.bytes - coalesce(unused, 0) AS used
    FROM data_files f
    JOIN space_views n USING (site, snapshot, db_name, file_name)
    LEFT JOIN (SELECT site, snapshot, db_name, file_id, sum(bytes) AS unused
               FROM space_views WHERE view_name = 'free_space' GROUP BY ALL) e
      ON e.site = f.site AND e.snapshot = f.snapshot AND e.db_name = f.db_name AND e.file_id = f.file_id
    WHERE NOT is_temp AND n.view_name = 'datafile_names'
    UNION ALL
    SELECT f.*, p.bytes_cached
    FROM data_files f
    JOIN space_views n USING (site, snapshot, db_name, file_id)
    LEFT JOIN (SELECT * FROM space_views WHERE view_name = 'temp_pool') p USING (site, snapshot, db_name, file_id)
    WHERE is_temp AND n.view_name = 'tempfile_ids'
)
SELECT DISTINCT site, snapshot, db_name, tablespace_name, file_name, file_id, bytes / 2 ** 20 AS size_mb,
       if(is_temp, coalesce(used, 0), used) / 2 ** 20 AS used_mb, (100 * used // nullif(bytes, 0))::BIGINT AS pct_used,
       maxbytes / 2 ** 20 AS max_mb, autoextensible
FROM measured
