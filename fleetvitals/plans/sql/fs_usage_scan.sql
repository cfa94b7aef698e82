WITH split AS (
    SELECT site, snapshot, server, generate_subscripts(lines, 1) AS line_no,
           regexp_extract_all(unnest(lines), '[^<space>]+') AS words
    FROM file_texts WHERE kind = 'fs'
), rejoined AS (
    SELECT *, CASE WHEN len(words) = 1
                   THEN list_concat(words, lead(words) OVER (PARTITION BY site, snapshot, server ORDER BY line_no))
                   ELSE words END AS f
    FROM split WHERE line_no > 1
)
SELECT site, snapshot, server,
       (row_number() OVER (PARTITION BY site, snapshot, server ORDER BY line_no))::INT AS row_no,
       f[1] AS filesystem, f[2] AS size, f[3] AS used, f[4] AS avail, f[5] AS use_text, f[6] AS mounted_on,
       try_cast(regexp_extract(f[5], '^%*(\d{1,9})%*$', 1) AS INT) AS use_pct
FROM rejoined WHERE len(f) = 6
