WITH readings AS (
    SELECT site, snapshot, db_name, 'check_tablespaces' AS check_name, -u_percent::DOUBLE AS place,
           tablespace_name AS label, u_percent > 80 AS offends
    FROM tablespace_max_usage
    UNION ALL
    SELECT site, snapshot, db_name, 'check_backups', epoch(start_time), start_text, r.status IS DISTINCT
    FROM 'COMPLETED'
    FROM recent_backups r JOIN backup_jobs USING (site, snapshot, db_name, job_id)
    UNION ALL
    SELECT site, snapshot, db_name, 'check_standby', thread_no, thread_no::VARCHAR, gap <> 0 FROM standby_gap
    UNION ALL
    SELECT site, snapshot, db_name, 'check_asm', -pct_used, coalesce(name, ''), pct_used > 80 FROM asm_diskgroup_usage
), tallies AS (
    SELECT site, snapshot, db_name AS source, check_name, count(*) FILTER (offends) AS n,
           string_agg(label, ', ' ORDER BY place, label) FILTER (offends) AS offenders
    FROM readings GROUP BY ALL
), wording(check_name, if_alert, if_ok, if_none) AS (
    VALUES ('check_tablespaces', '{} is/are above 80% usage', 'Tablespaces are at a good level', 'tablespaces'),
           ('check_backups', 'Backups started on {} is/are incomplete', 'All backups on report are completed',
           'backups'),
           ('check_standby', 'Primary and standby in thread/s {} is/are out-of-sync',
            'Primary and standby are in-sync', 'data guards'),
           ('check_asm', 'Diskgroup {} is/are above 80% usage', 'All diskgroups are below 80% usage', 'ASM')
), subjects AS (
    SELECT *, if(check_name = 'check_asm', min(db_name) OVER (PARTITION BY site), db_name) AS source
    FROM (SELECT DISTINCT site, snapshot, t.db_name FROM db_captures JOIN topology t USING (site)), wording
)
SELECT site, snapshot, check_name, db_name AS entity,
       CASE WHEN n > 0 THEN 'ALERT' WHEN n = 0 THEN 'OK' ELSE 'NO_DATA' END AS status,
       coalesce(n, 0) AS n_offenders, offenders,
       CASE WHEN n > 0 THEN replace(if_alert, '{}', offenders) WHEN n = 0 THEN if_ok
            ELSE 'No ' || if_none || ' detected' END AS message
FROM subjects LEFT JOIN tallies USING (site, snapshot, check_name, source)
