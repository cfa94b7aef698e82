WITH rulers AS (
    SELECT * FROM (
        SELECT path, line_no AS ruler_no, line AS ruler, lag(line) OVER (PARTITION BY path ORDER BY line_no) AS heading
        FROM spool_lines
    ) WHERE regexp_full_match(ruler, '[-<space>]+')
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY ruler_no) = 1
)
SELECT *, [{'first': i, 'width': length(regexp_extract(ruler[i:], '^[^ ]*'))}
           FOR i IN generate_series(1, length(ruler)) IF regexp_matches(ruler[:i], '(^| )[^- ]*-$')] AS spans
FROM rulers
