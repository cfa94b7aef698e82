SELECT site, snapshot, db_name, inst_id, strftime(logon_time, '%d/%m/%Y %H:%M:%S') AS logon_text
FROM db_sessions WHERE sid = 1
