SELECT * FROM (
    SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM file_texts WHERE is_spool AND NOT contains(text, 'no rows selected')
) WHERE NOT regexp_matches(line, '^[<space>]*(SQL>|$)') AND NOT contains(line, 'selected.')
