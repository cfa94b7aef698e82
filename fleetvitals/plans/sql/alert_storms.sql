WITH paused AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY site, instance_name ORDER BY ts) > INTERVAL 600 SECOND,
           true) AS opens
    FROM alert_history_merge
), bursts AS (
    SELECT *, max(CASE WHEN opens THEN ts END) OVER (PARTITION BY site, instance_name ORDER BY ts) AS start_ts
    FROM paused
)
SELECT site, instance_name, start_ts, max(last_ts) AS end_ts, sum(n)::BIGINT AS n_events, count(*) AS n_messages,
       first(message ORDER BY n DESC, message) AS top_message
FROM (SELECT site, instance_name, start_ts, message, max(ts) AS last_ts, count(*) AS n FROM bursts GROUP BY ALL)
GROUP BY ALL HAVING sum(n) >= 5
