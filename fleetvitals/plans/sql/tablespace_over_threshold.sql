SELECT site, snapshot, db_name, tablespace_name, unused / 2 ** 20 AS free_mb, total / 2 ** 20 AS total_mb,
       (total - unused) / total * 100 AS pct_used
FROM (SELECT site, snapshot, db_name, tablespace_name, sum(bytes) AS total
      FROM data_files WHERE NOT is_temp GROUP BY ALL)
JOIN tablespace_free_bytes USING (site, snapshot, db_name, tablespace_name)
WHERE total <> 0 AND (total - unused) * 100 * sign(total) >= 80 * abs(total)
