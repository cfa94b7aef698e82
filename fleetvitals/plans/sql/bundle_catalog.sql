WITH split AS (
    SELECT path, string_split(path, '/') AS part, octet_length(content) AS n_bytes FROM bundle_files
), placed AS (
    SELECT path, part[1] AS site, part[2][:8] AS snapshot,
           CASE WHEN len(part) >= 4 THEN part[3] END AS server,
           CASE WHEN len(part) = 5 THEN part[4] END AS instance_name,
           part[-1] AS file_name, len(part) AS depth, n_bytes
    FROM split
    WHERE len(part) BETWEEN 3 AND 5 AND NOT list_contains(part, '')
      AND regexp_full_match(part[2], '[0-9]{8}_healthcheck_19C')
)
SELECT path, site, snapshot, server, instance_name, db_name, file_name,
       coalesce(CASE depth
           WHEN 3 THEN CASE
               WHEN ends_with(file_name, '.csv') THEN 'log_switch'
               WHEN file_name = 'findings.md' THEN 'findings'
               WHEN file_name = 'template_findings.md' THEN 'findings_template' END
           WHEN 4 THEN CASE file_name
               WHEN 'FS.txt' THEN 'fs' WHEN 'crs.txt' THEN 'crs' WHEN 'lstnr.txt' THEN 'listener' END
           ELSE CASE
               WHEN file_name = 'alert_' || instance_name || '.log' THEN 'alert'
               WHEN regexp_full_match(server, 'NODE[0-9]+') AND ends_with(file_name, '.html')
                    AND starts_with(file_name, 'awrrpt_' || server[5:] || '_') THEN 'awr'
               WHEN file_name = 'dba_data_files.txt' THEN 'physical_size'
               WHEN file_name = 'dba_segments.txt' THEN 'logical_size'
               WHEN file_name = 'tablespace_2.txt' THEN 'tablespace'
               WHEN file_name = 'controlfile.txt' THEN 'controlfile'
               WHEN file_name = 'check_backup.txt' THEN 'backup'
               WHEN file_name = 'check_if_sync.txt' THEN 'data_guard'
               WHEN file_name = 'invalid_objects.txt' THEN 'invalid_objects'
               WHEN file_name = 'ASM.txt' THEN 'asm' END
       END, 'other') AS kind,
       n_bytes
FROM placed LEFT JOIN topology USING (site, server, instance_name)
