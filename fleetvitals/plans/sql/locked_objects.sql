SELECT site, snapshot, db_name, inst_id, i.instance_name, rpad(s.sid::VARCHAR, 7, ' ') AS sid_text,
       rpad(s.serial::VARCHAR, 7, ' ') AS serial_text, s.status AS session_status, l.username AS db_user,
       l.os_user_name AS os_user, o.owner AS object_owner, o.object_name, o.object_type
FROM instance_views l
JOIN db_sessions s USING (site, snapshot, db_name, inst_id, sid)
JOIN db_objects o USING (site, snapshot, db_name, object_id)
JOIN instance_views i USING (site, snapshot, db_name, inst_id)
WHERE l.view_name = 'locks' AND i.view_name = 'instances'
