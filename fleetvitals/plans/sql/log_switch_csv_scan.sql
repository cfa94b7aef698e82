WITH numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM file_texts WHERE kind = 'log_switch'
), split AS (
    SELECT path, line_no,
           [regexp_replace(
                CASE WHEN regexp_matches(f, '^[<space>]*"')
                     THEN replace(regexp_replace(f, '^[<space>]*"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE f END,
                '^[<space>]+|[<space>]+$', '', 'g')
            FOR f IN regexp_extract_all(',' || line, ',((?:[<space>]*"(?:[^"]|"")*)?[^,]*)', 1)] AS fields
    FROM numbered
), dated AS (
    SELECT *, try_strptime(fields[2][:7] || '20' || fields[2][8:], '%d-%b-%Y')::DATE AS day
    FROM split
    WHERE len(fields) = 26 AND regexp_full_match(fields[2], '\d\d-[A-Za-z]{3}-\d\d')
      AND path IN (SELECT path FROM split
                   WHERE line_no = 1 AND fields = ['NAME', 'DAY'] || [printf('%02d', h) FOR h IN range(24)])
)
SELECT path, line_no::INT AS line_no, h::INT AS hour, nullif(fields[1], '') AS db_label, day,
       CASE WHEN regexp_full_match(fields[h + 3], '\d{1,18}') THEN try_cast(fields[h + 3] AS BIGINT) END AS switches
FROM dated, range(24) AS hours(h) WHERE day IS NOT NULL
