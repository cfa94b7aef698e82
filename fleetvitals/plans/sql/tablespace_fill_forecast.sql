WITH fitted AS (
    SELECT site, db_name, tablespace_name, count(*) AS n_points, max(snapshot) AS last_snapshot,
           first(total_free ORDER BY snapshot DESC) AS free_mb,
           regr_slope(total_used, epoch(collected_at) / 86400) AS slope
    FROM tablespace_max_usage JOIN db_captures USING (site, snapshot, db_name)
    WHERE total_used IS NOT NULL GROUP BY ALL HAVING count(DISTINCT collected_at) >= 3
)
SELECT * EXCLUDE (slope), if(abs(slope) < 0.001, 0, slope) AS mb_per_day,
       CASE WHEN mb_per_day > 0 THEN greatest(free_mb / mb_per_day, 0) END AS days_to_full
FROM fitted
