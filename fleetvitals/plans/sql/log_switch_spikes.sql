WITH compared AS (
    SELECT *, coalesce(sum(switches) OVER week, 0) AS total, coalesce(sum(switches * switches) OVER week, 0) AS squares,
           min(hour_start) OVER (PARTITION BY site, db_name) AS first_hour
    FROM stream_log_switch_counts
    WINDOW week AS (PARTITION BY site, db_name ORDER BY hour_start
                    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT site, db_name, hour_start, switches, total / 168 AS baseline_mean,
       sqrt(168 * squares - total * total) / 168 AS baseline_sd
FROM compared
WHERE switches >= 5 AND hour_start >= first_hour + INTERVAL 168 HOUR
  AND 168 * switches - total > 3 * sqrt(168 * squares - total * total)
