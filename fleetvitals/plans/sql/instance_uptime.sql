SELECT site, snapshot, db_name, inst_id, db_unique_name, database_role, log_mode, open_mode, host_name, logins,
       strftime(startup_time, '%d-%m-%Y %H:%M:%S') AS startup_text
FROM instance_views JOIN db_captures USING (site, snapshot, db_name) WHERE view_name = 'instances'
