SELECT site, snapshot, db_name, tablespace_name, sum(bytes) AS unused
FROM space_views WHERE view_name = 'free_space' GROUP BY ALL
