SELECT site, snapshot, instance_name, date_trunc('hour', ts) AS hour_start, count(*) AS n_blocks,
       count(*) FILTER (is_notable) AS n_notable
FROM timed_blocks GROUP BY ALL
