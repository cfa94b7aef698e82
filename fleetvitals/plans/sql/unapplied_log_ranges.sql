WITH listed AS (
    SELECT a.* FROM archived_logs a JOIN db_captures USING (site, snapshot, db_name, resetlogs_change)
    SEMI JOIN (SELECT site, db_name FROM topology WHERE is_standby) USING (site, db_name)
), posts AS (
    SELECT site, snapshot, db_name, thread_no, sequence_no AS seq, false AS is_tail FROM listed WHERE applied = 'YES'
    UNION SELECT site, snapshot, db_name, thread_no, min(sequence_no) - 1, false FROM listed GROUP BY ALL
    UNION SELECT site, snapshot, db_name, thread_no, max(sequence_no) + 1, true FROM listed GROUP BY ALL
)
SELECT site, snapshot, db_name, thread_no,
       lag(seq) OVER (PARTITION BY site, snapshot, db_name, thread_no ORDER BY seq) + 1 AS first_seq,
       seq - 1 AS last_seq, seq - first_seq AS n_logs, is_tail
FROM posts QUALIFY n_logs > 0
