SELECT regexp_replace(message, '[0-9]+', '#', 'g') AS template, count(*) AS n_events,
       count(DISTINCT message) AS n_messages, count(DISTINCT site) AS n_sites, min(ts) AS first_ts,
       max(ts) AS last_ts, min(message) AS example
FROM alert_history_merge GROUP BY ALL
