SELECT site, snapshot, db_name, inst_id, s.sid, s.serial, s.username AS database_user,
       upper(strftime(logon_time, '%d-%b-%Y %H:%M:%S')) AS logon_text, status, machine, port, program,
       replace(CASE WHEN last_call_et IS NULL THEN ' Day(s)'
                    WHEN last_call_et < 60 THEN last_call_et || ' Seconds'
                    WHEN last_call_et < 3600 THEN (last_call_et + 30) // 60 || ' Minutes'
                    WHEN last_call_et < 86400 THEN (last_call_et + 180) // 360 * 0.1 || ' Hour(s)'
                    ELSE (last_call_et + 4320) // 8640 * 0.1 || ' Day(s)' END, '.0 ', ' ') AS inactive_time
FROM db_sessions s JOIN instance_views v USING (site, snapshot, db_name, inst_id)
WHERE status = 'INACTIVE' AND view_name = 'processes' AND address = paddr
