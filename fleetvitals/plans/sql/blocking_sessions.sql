SELECT site, snapshot, db_name, inst_id, sid, blocking_session, serial, username, wait_class, seconds_in_wait
FROM db_sessions WHERE blocking_session IS NOT NULL
