WITH listed AS (
    SELECT site, snapshot, db_name, 'dba_data_files' AS listing FROM db_captures
    UNION ALL SELECT site, snapshot, db_name, 'dba_segments' FROM db_captures
    UNION ALL SELECT site, snapshot, db_name, 'datafiles' FROM datafile_usage
    UNION ALL SELECT site, snapshot, db_name, 'table_usage' FROM tablespace_over_threshold
    UNION ALL SELECT site, snapshot, db_name, 'tablespace_2' FROM tablespace_max_usage
    UNION ALL SELECT site, snapshot, db_name, 'tablespace_with_temporaryTBS' FROM tablespace_allocation
    UNION ALL SELECT site, snapshot, db_name, 'ASM' FROM asm_diskgroup_usage
    UNION ALL SELECT site, snapshot, db_name, 'asm_diskgroup' FROM asm_disks
    UNION ALL SELECT site, snapshot, db_name, 'controlfile' FROM control_files
    UNION ALL SELECT site, snapshot, db_name, 'dba_indexes' FROM index_extents
    UNION ALL SELECT site, snapshot, db_name, 'Vlog' FROM redo_log_groups
    UNION ALL SELECT site, snapshot, db_name, 'uptime' FROM instance_uptime
    UNION ALL SELECT site, snapshot, db_name, 'invalid_objects' FROM invalid_object_counts
    UNION ALL SELECT site, snapshot, db_name, 'check_backup' FROM recent_backups
    UNION ALL SELECT site, snapshot, db_name, 'backup_status' FROM recent_backups WHERE within_3_days
    UNION ALL SELECT site, snapshot, db_name, 'check_if_sync' FROM standby_gap
    UNION ALL SELECT site, snapshot, db_name, 'select_all_redo_logs' FROM redo_log_members
    UNION ALL SELECT site, snapshot, db_name, 'LOCKED_OBJECTS' FROM locked_objects
    UNION ALL SELECT site, snapshot, db_name, 'archivelog_volume' FROM archive_volume_daily
), expected AS (
    SELECT site, snapshot, db_name,
           unnest(['dba_data_files', 'dba_segments', 'datafiles', 'table_usage', 'tablespace_2',
                   'tablespace_with_temporaryTBS', 'ASM', 'asm_diskgroup', 'controlfile', 'dba_indexes', 'Vlog',
                   'uptime', 'invalid_objects', 'check_backup', 'backup_status', 'check_if_sync',
                   'select_all_redo_logs', 'LOCKED_OBJECTS', 'archivelog_volume']) AS listing
    FROM db_captures
)
SELECT site, snapshot, db_name, listing, count(listed.listing) AS n_rows
FROM expected LEFT JOIN listed USING (site, snapshot, db_name, listing) GROUP BY ALL
