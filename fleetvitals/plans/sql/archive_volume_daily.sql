SELECT site, snapshot, db_name, completion_time::DATE AS day, sum(blocks * block_size) / 2 ** 30 AS size_gb
FROM archived_logs JOIN db_captures USING (site, snapshot, db_name)
WHERE completion_time BETWEEN collected_at - INTERVAL 168 HOUR AND collected_at GROUP BY ALL
