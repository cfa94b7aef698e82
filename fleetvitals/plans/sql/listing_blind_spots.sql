WITH partners AS (
    SELECT DISTINCT site, snapshot, db_name, inst_id, view_name, if(view_name = 'sqlarea', address, NULL) AS address
    FROM instance_views
), candidates AS (
    SELECT site, snapshot, db_name, 'blocked_session_sql' AS query_name,
           (site, snapshot, db_name, inst_id, sid)
           IN (SELECT (site, snapshot, db_name, inst_id, sid) FROM blocked_session_sql) AS is_listed
    FROM db_sessions WHERE blocking_session IS NOT NULL
    UNION ALL
    SELECT site, snapshot, db_name, 'inactive_sessions',
           (site, snapshot, db_name, inst_id, sid)
           IN (SELECT (site, snapshot, db_name, inst_id, sid) FROM inactive_sessions)
    FROM db_sessions WHERE status = 'INACTIVE'
    UNION ALL
    SELECT site, snapshot, db_name, 'long_operations', s.sid IS NOT NULL AND q.address IS NOT NULL
    FROM instance_views o
    LEFT JOIN db_sessions s USING (site, snapshot, db_name, inst_id, sid, serial)
    LEFT JOIN (SELECT * FROM partners WHERE view_name = 'sqlarea') q USING (site, snapshot, db_name, inst_id, address)
    WHERE o.view_name = 'longops' AND sofar <> totalwork
    UNION ALL
    SELECT site, snapshot, db_name, 'locked_objects', s.sid + o.object_id + i.inst_id IS NOT NULL
    FROM instance_views l
    LEFT JOIN db_sessions s USING (site, snapshot, db_name, inst_id, sid)
    LEFT JOIN db_objects o USING (site, snapshot, db_name, object_id)
    LEFT JOIN (SELECT * FROM partners WHERE view_name = 'instances') i USING (site, snapshot, db_name, inst_id)
    WHERE l.view_name = 'locks'
    UNION ALL
    SELECT site, snapshot, db_name, 'datafile_usage',
           EXISTS (SELECT 1 FROM space_views v
                   WHERE v.site = f.site AND v.snapshot = f.snapshot AND v.db_name = f.db_name
                     AND if(f.is_temp, v.view_name = 'tempfile_ids' AND v.file_id = f.file_id,
                            v.view_name = 'datafile_names' AND v.file_name = f.file_name))
    FROM data_files f
    UNION ALL
    SELECT site, snapshot, db_name, 'tablespace_max_usage', u.tablespace_name IS NOT NULL
    FROM (SELECT DISTINCT site, snapshot, db_name, tablespace_name FROM data_files WHERE NOT is_temp)
    LEFT JOIN tablespace_max_usage u USING (site, snapshot, db_name, tablespace_name)
    UNION ALL
    SELECT site, snapshot, db_name, 'redo_log_members', m.group_no IS NOT NULL
    FROM redo_log_groups
    LEFT JOIN (SELECT DISTINCT site, snapshot, db_name, group_no FROM redo_log_members) m
    USING (site, snapshot, db_name, group_no)
    UNION ALL
    SELECT site, snapshot, db_name, 'standby_gap', g.thread_no IS NOT NULL
    FROM (SELECT DISTINCT site, snapshot, db_name, thread_no FROM archived_logs)
    LEFT JOIN standby_gap g USING (site, snapshot, db_name, thread_no)
)
SELECT site, snapshot, db_name, query_name, count(*) AS n_candidates, count(*) FILTER (NOT is_listed) AS n_lost
FROM candidates GROUP BY ALL
