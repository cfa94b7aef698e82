WITH numbered AS (
    SELECT *, sum(is_header::INT) OVER (PARTITION BY site, snapshot, instance_name ORDER BY line_no)::BIGINT AS block_no
    FROM flagged_lines
), joined AS (
    SELECT site, snapshot, instance_name, block_no, min(line) FILTER (is_header) AS ts_text, count(*) - 1 AS n_lines,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT is_header), '') AS message
    FROM numbered WHERE block_no > 0 GROUP BY site, snapshot, instance_name, block_no
)
SELECT site, snapshot, instance_name, block_no, ts_text,
       CASE WHEN regexp_matches(ts_text, '^0000-|^\w{3} .* 0000$') THEN NULL
            WHEN regexp_matches(ts_text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d([.+Z-]|$)')
                THEN try_strptime(ts_text[:19], '%Y-%m-%dT%H:%M:%S')
            WHEN regexp_full_match(ts_text, '(?i)(mon|tue|wed|thu|fri|sat|sun) [a-z]{3} \s?\d+ \S+ \d{4}')
                THEN try_strptime(regexp_replace(ts_text[5:], '\s+', ' ', 'g'), '%b %d %H:%M:%S %Y')
       END AS ts,
       n_lines, message
FROM joined
