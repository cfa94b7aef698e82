WITH protected AS (
    SELECT site, snapshot, db_name, collected_at,
           max(end_time) FILTER (status = 'COMPLETED' AND input_type IN ('DB FULL', 'DB INCR')
                                 AND end_time <= collected_at) AS last_backup_end
    FROM db_captures LEFT JOIN backup_jobs USING (site, snapshot, db_name) GROUP BY ALL
), to_replay AS (
    SELECT site, snapshot, db_name, resetlogs_change, thread_no, sequence_no, max(blocks * block_size) AS bytes
    FROM protected JOIN archived_logs USING (site, snapshot, db_name)
    WHERE completion_time > last_backup_end AND completion_time <= collected_at GROUP BY ALL
)
SELECT site, snapshot, db_name, last_backup_end,
       (epoch_us(collected_at) - epoch_us(last_backup_end)) / 3.6e9 AS hours_since,
       CASE WHEN last_backup_end IS NOT NULL THEN count(sequence_no) END AS n_logs,
       CASE WHEN last_backup_end IS NOT NULL THEN coalesce(sum(bytes), 0) / 2 ** 30 END AS redo_gb
FROM protected LEFT JOIN to_replay USING (site, snapshot, db_name)
GROUP BY site, snapshot, db_name, collected_at, last_backup_end
