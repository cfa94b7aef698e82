SELECT site, snapshot, db_name, thread_no, max(sequence_no) AS primary_seq,
       max(sequence_no) FILTER (applied = 'YES') AS standby_seq, primary_seq - standby_seq AS gap
FROM archived_logs JOIN db_captures USING (site, snapshot, db_name, resetlogs_change)
GROUP BY site, snapshot, db_name, thread_no HAVING standby_seq IS NOT NULL
