SELECT site, snapshot, db_name, inst_id, o.username, o.sid, o.serial, q.sql_text AS long_ops, o.message, o.sofar,
       o.totalwork, round(o.elapsed_seconds / 60, 2) AS elapsed_mins, round(o.time_remaining / 60, 2) AS remaining_mins
FROM instance_views o
JOIN db_sessions s USING (site, snapshot, db_name, inst_id, sid, serial)
JOIN instance_views q USING (site, snapshot, db_name, inst_id, address)
WHERE o.view_name = 'longops' AND o.sofar <> o.totalwork AND q.view_name = 'sqlarea'
