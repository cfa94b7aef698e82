WITH switches AS (
    SELECT DISTINCT site, snapshot, db_name, a.resetlogs_change, thread_no, sequence_no, first_time
    FROM archived_logs a JOIN db_captures USING (site, snapshot, db_name)
    WHERE first_time::DATE > collected_at - INTERVAL 40 DAY
), daily AS (
    SELECT site, snapshot, db_name, first_time::DATE AS day, list(hour(first_time)) AS hours FROM switches GROUP BY ALL
), counted AS (
    SELECT *, [len([x FOR x IN hours IF x = h]) FOR h IN range(24)] AS n FROM daily
)
SELECT site, snapshot, db_name, coalesce(db_role, 'unknown') AS db_role, day,
       n[1] AS h00, n[2] AS h01, n[3] AS h02, n[4] AS h03, n[5] AS h04, n[6] AS h05, n[7] AS h06, n[8] AS h07,
       n[9] AS h08, n[10] AS h09, n[11] AS h10, n[12] AS h11, n[13] AS h12, n[14] AS h13, n[15] AS h14, n[16] AS h15,
       n[17] AS h16, n[18] AS h17, n[19] AS h18, n[20] AS h19, n[21] AS h20, n[22] AS h21, n[23] AS h22, n[24] AS h23
FROM counted LEFT JOIN (SELECT site, db_name, min(db_role) AS db_role FROM topology GROUP BY ALL) USING (site, db_name)
