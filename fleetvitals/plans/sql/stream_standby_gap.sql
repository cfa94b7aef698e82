SELECT site, db_name, thread_no, max(snapshot) AS last_snapshot, arg_max(primary_seq, snapshot) AS primary_seq,
       arg_max(standby_seq, snapshot) AS standby_seq, arg_max(gap, snapshot) AS gap, max(gap) AS worst_gap,
       count(*) FILTER (gap > 0) AS snapshots_behind
FROM standby_gap GROUP BY site, db_name, thread_no
