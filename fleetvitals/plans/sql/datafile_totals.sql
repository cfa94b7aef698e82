SELECT site, snapshot, db_name, count(*) AS n_rows, sum(size_mb) AS total_size_mb, sum(used_mb) AS total_used_mb,
       avg(pct_used) AS avg_pct_used
FROM datafile_usage GROUP BY ALL
