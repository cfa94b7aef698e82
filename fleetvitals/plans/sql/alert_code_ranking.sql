WITH mentions AS (
    SELECT DISTINCT site, instance_name, ts_text, message, ts, is_hidden,
           ltrim(unnest(regexp_extract_all(message, '(?i)ORA-(\d+)', 1)), '0') AS digits
    FROM timed_blocks
), counted AS (
    SELECT date_trunc('month', ts)::DATE AS month, 'ORA-' || repeat('0', 5 - length(digits)) || digits AS code,
           count(*) AS n_events, count(DISTINCT site) AS n_sites, count(*) FILTER (is_hidden) AS n_hidden
    FROM mentions GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY month ORDER BY n_events DESC) AS code_rank FROM counted
