SELECT site, snapshot, db_name, inst_id, s.sid, s.serial, blocking_session, sql_id, last_call_et / 60 AS minutes,
       logon_time, event, sql_text
FROM db_sessions s JOIN instance_views v USING (site, snapshot, db_name, inst_id)
WHERE blocking_session IS NOT NULL AND view_name = 'sqlarea' AND address = sql_address
