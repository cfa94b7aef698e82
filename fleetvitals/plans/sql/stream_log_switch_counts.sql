SELECT site, db_name, date_trunc('hour', first_time) AS hour_start, count(*) AS switches,
       count(DISTINCT thread_no) AS n_threads
FROM (SELECT DISTINCT site, db_name, resetlogs_change, thread_no, sequence_no, first_time FROM archived_logs)
GROUP BY ALL
