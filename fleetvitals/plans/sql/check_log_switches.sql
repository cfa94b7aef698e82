WITH hourly AS (
    SELECT site, snapshot, db_name, thread_no, date_trunc('hour', first_time),
           count(DISTINCT (a.resetlogs_change, sequence_no, first_time)) AS n
    FROM archived_logs a JOIN db_captures USING (site, snapshot, db_name)
    WHERE first_time BETWEEN collected_at - INTERVAL 7 DAY AND collected_at GROUP BY ALL
), sized AS (
    SELECT site, snapshot, db_name, list_min([g.bytes FOR g IN logs]) / 2 ** 20 AS log_mb FROM db_captures
)
SELECT site, snapshot, db_name,
       CASE WHEN max(n) > 12 THEN 'ALERT' WHEN max(n) > 0 THEN 'OK' ELSE 'NO_DATA' END AS status,
       max(n) AS peak_per_hour, count(*) FILTER (n > 12) AS busy_hours, log_mb,
       CASE WHEN max(n) > 12 THEN ceil(log_mb * max(n) / 12)::BIGINT END AS suggested_log_mb
FROM sized LEFT JOIN hourly USING (site, snapshot, db_name) GROUP BY site, snapshot, db_name, log_mb
