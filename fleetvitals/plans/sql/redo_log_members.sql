SELECT site, snapshot, db_name, g.inst_id, group_no, thread_no, sequence_no, archived, status, type,
       member AS redolog_file_name, bytes / 2 ** 20 AS size_mb
FROM redo_log_groups g
JOIN (SELECT site, snapshot, db_name, unnest(logfiles, recursive := true) FROM db_captures)
USING (site, snapshot, db_name, group_no)
