WITH ceilings AS (
    SELECT site, snapshot, db_name, file_id, 8192 * max(maxextend) AS top
    FROM space_views WHERE view_name = 'file_ext' GROUP BY ALL
), sized AS (
    SELECT site, snapshot, db_name, tablespace_name, sum(bytes) / 2 ** 20 AS cur_mb,
           sum(coalesce(top, bytes)) / 2 ** 20 AS max_mb
    FROM data_files LEFT JOIN ceilings USING (site, snapshot, db_name, file_id) WHERE NOT is_temp GROUP BY ALL
)
SELECT sized.*, cur_mb - round(coalesce(unused, 0) / 2 ** 20) AS total_used, max_mb - total_used AS total_free,
       round(100 * total_used / nullif(max_mb, 0))::BIGINT AS u_percent
FROM sized
SEMI JOIN (SELECT * FROM space_views WHERE view_name = 'tablespaces') USING (site, snapshot, db_name, tablespace_name)
LEFT JOIN tablespace_free_bytes USING (site, snapshot, db_name, tablespace_name)
