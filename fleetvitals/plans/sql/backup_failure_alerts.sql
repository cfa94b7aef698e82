SELECT j.site, j.db_name, job_id, start_time, status, count(ts) AS n_events, min(ts) AS first_ts,
       first(message ORDER BY ts, message) AS first_message
FROM backup_history_merge j
LEFT JOIN (SELECT site, db_name, ts, message FROM alert_history_merge JOIN topology USING (site, instance_name)) e
  ON e.site = j.site AND e.db_name = j.db_name
 AND ts BETWEEN start_time - INTERVAL 600 SECOND AND coalesce(end_time, start_time) + INTERVAL 600 SECOND
WHERE start_time IS NOT NULL AND coalesce(status, '') NOT IN ('COMPLETED', 'RUNNING')
GROUP BY ALL
