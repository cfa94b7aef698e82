WITH cut AS (
    SELECT path, row_no, col_no, substr(heading, span.first, span.width) AS heading,
           substr(row_text, span.first, span.width) AS cell
    FROM (SELECT *, generate_subscripts(spans, 1) AS col_no, unnest(spans) AS span
          FROM spool_unwrap JOIN spool_rulers USING (path))
    UNION ALL
    SELECT path, 1, 1, 'SUM(GB)', text FROM file_texts
    WHERE kind IN ('physical_size', 'logical_size')
      AND regexp_full_match(text, '[<space>]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[<space>]*')
      AND isfinite(try_cast(regexp_extract(text, '[^<space>]+') AS DOUBLE))
), stripped AS (
    SELECT path, kind, row_no, col_no::INT AS col_no,
           nullif(regexp_replace(heading, '^[<space>]+|[<space>]+$', '', 'g'), '') AS heading,
           nullif(regexp_replace(cell, '^[<space>]+|[<space>]+$', '', 'g'), '') AS cell
    FROM cut JOIN bundle_catalog USING (path)
)
SELECT *, CASE WHEN regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS num
FROM stripped
