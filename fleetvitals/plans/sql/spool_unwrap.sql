WITH body AS (
    SELECT path, line_no, line,
           regexp_matches(substr(line, spans[1].first, spans[1].width), '[^<space>]') AS opens
    FROM spool_lines JOIN spool_rulers USING (path)
    WHERE line_no > ruler_no AND line <> ruler AND line IS DISTINCT FROM heading
), grouped AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY path ORDER BY line_no) AS opened FROM body
)
SELECT path, (row_number() OVER (PARTITION BY path ORDER BY opened))::INT AS row_no,
       string_agg(CASE WHEN opens THEN line ELSE ' ' || regexp_replace(line, '^[<space>]+|[<space>]+$', '', 'g') END,
                  '' ORDER BY line_no) AS row_text
FROM grouped GROUP BY path, opened
