SELECT site, snapshot, db_name, is_temp, tablespace_name, coalesce(used, 0) / 2 ** 30 AS used_gb, alloc_gb, physical_gb,
       round(100 * used_gb / nullif(alloc_gb, 0))::BIGINT AS pct_used
FROM (SELECT site, snapshot, db_name, is_temp, tablespace_name, sum(bytes) / 2 ** 30 AS physical_gb,
             sum(CASE autoextensible WHEN 'YES' THEN maxbytes WHEN 'NO' THEN bytes END) / 2 ** 30 AS alloc_gb
      FROM data_files GROUP BY ALL)
LEFT JOIN (SELECT site, snapshot, db_name, tablespace_name, sum(segment_bytes) AS used FROM db_objects GROUP BY ALL)
USING (site, snapshot, db_name, tablespace_name)
