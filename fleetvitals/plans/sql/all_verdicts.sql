SELECT site, snapshot, 'check_tablespaces' AS check_name, 2 AS section_no, db_name AS entity, status, n_offenders,
       message
FROM check_tablespaces
UNION ALL SELECT site, snapshot, 'check_backups', 3, db_name, status, n_offenders, message FROM check_backups
UNION ALL SELECT site, snapshot, 'check_standby', 4, db_name, status, n_offenders, message FROM check_standby
UNION ALL SELECT site, snapshot, 'check_asm', 6, db_name, status, n_offenders, message FROM check_asm
UNION ALL SELECT site, snapshot, 'check_filesystems', 7, server, status, n_offenders, message FROM check_filesystems
