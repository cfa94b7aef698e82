WITH pieces AS (
    SELECT path, generate_subscripts(found, 1) AS pos, unnest(found) AS piece
    FROM (SELECT path, regexp_extract_all(text, '(?s)<!--.*?(?:-->|$)|<[^>]*>?|[^<]+') AS found
          FROM file_texts WHERE kind = 'awr')
), tagged AS (
    SELECT *, lower(regexp_extract(piece, '^<(/?\w+)', 1)) AS tag FROM pieces
), nested AS (
    SELECT *, sum(CASE tag WHEN 'table' THEN 1 WHEN '/table' THEN -1 ELSE 0 END) OVER so_far AS depth,
           max(CASE WHEN tag = 'tr' THEN pos END) OVER so_far AS row_pos,
           max(CASE WHEN tag IN ('td', 'th') THEN pos END) OVER so_far AS cell_pos,
           max(CASE WHEN tag IN ('/td', '/th', '/tr', 'tr') THEN pos END) OVER so_far AS closed_pos
    FROM tagged WINDOW so_far AS (PARTITION BY path ORDER BY pos)
), wanted AS (
    SELECT path, pos AS table_pos,
           regexp_extract(piece, '(?i:summary)=["'']This table displays ([a-z ]*)["'']', 1) AS phrase,
           (SELECT min(pos) FROM nested n
            WHERE n.path = t.path AND n.tag = '/table' AND n.pos > t.pos AND n.depth < t.depth) AS end_pos
    FROM nested t WHERE tag = 'table'
    QUALIFY phrase = 'database instance information'
         OR (phrase IN ('host information', 'snapshot information', 'instance efficiency percentages')
             AND row_number() OVER (PARTITION BY path, phrase ORDER BY pos) = 1)
), decoded AS (
    SELECT *, replace(replace(replace(regexp_replace(piece, '&nbsp;|&#160;', chr(160), 'g'),
                                      '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS plain
    FROM nested WHERE cell_pos > closed_pos
), table_cells AS (
    SELECT path, table_pos, row_pos, cell_pos,
           string_agg(CASE WHEN starts_with(piece, '<') THEN ''
                           ELSE regexp_replace(plain, '^[<space>]+|[<space>]+$', '', 'g') END, '' ORDER BY pos) AS cell
    FROM wanted JOIN decoded USING (path)
    WHERE row_pos > table_pos AND (pos < end_pos OR end_pos IS NULL)
    GROUP BY ALL
)
SELECT path, phrase, table_pos, row_pos, list(cell ORDER BY cell_pos) AS cells
FROM wanted LEFT JOIN table_cells USING (path, table_pos) GROUP BY ALL
