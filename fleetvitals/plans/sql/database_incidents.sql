WITH signals AS (
    SELECT site, db_name, 'storm' AS signal, start_ts, end_ts, instance_name, n_events, top_message
    FROM alert_storms JOIN topology USING (site, instance_name)
    UNION ALL BY NAME
    SELECT site, db_name, 'backup' AS signal, start_time AS start_ts, greatest(start_time, end_time) AS end_ts
    FROM backup_history_merge SEMI JOIN backup_failure_alerts USING (site, db_name, job_id)
    UNION ALL BY NAME
    SELECT site, db_name, 'spike' AS signal, hour_start AS start_ts, hour_start + INTERVAL 1 HOUR AS end_ts
    FROM log_switch_spikes
), openings AS (
    SELECT DISTINCT site, db_name, start_ts FROM signals s
    WHERE NOT EXISTS (
        SELECT 1 FROM signals e
        WHERE e.site = s.site AND e.db_name = s.db_name
          AND e.start_ts < s.start_ts AND e.end_ts + INTERVAL 600 SECOND >= s.start_ts)
)
SELECT s.site, s.db_name, o.start_ts, max(end_ts) AS end_ts,
       count(*) FILTER (signal = 'storm') AS n_storms,
       count(*) FILTER (signal = 'backup') AS n_failed_backups,
       count(*) FILTER (signal = 'spike') AS n_spikes,
       count(DISTINCT instance_name) AS n_instances, coalesce(sum(n_events), 0)::BIGINT AS n_events,
       first(top_message ORDER BY s.n_events DESC NULLS LAST, top_message) AS top_message
FROM signals s ASOF JOIN openings o ON o.site = s.site AND o.db_name = s.db_name AND s.start_ts >= o.start_ts
GROUP BY s.site, s.db_name, o.start_ts
