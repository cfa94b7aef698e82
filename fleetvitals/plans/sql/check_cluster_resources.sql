WITH numbered AS (
    SELECT path, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM file_texts WHERE kind = 'crs'
), labelled AS (
    SELECT path,
           regexp_extract(line, '^[<space>]+(?:\d+[<space>]+)?(ONLINE|OFFLINE)[<space>]+([^<space>]+)',
                          ['wanted', 'actual']) AS state,
           last_value(CASE WHEN regexp_matches(line, '^[^<space>]') THEN regexp_replace(line, '[<space>]+$', '') END
                      IGNORE NULLS) OVER (PARTITION BY path ORDER BY line_no) AS resource
    FROM numbered
), states AS (
    SELECT path, resource, state.wanted = 'ONLINE' AND state.actual <> 'ONLINE' AS offends
    FROM labelled WHERE resource IS NOT NULL AND state.wanted <> ''
)
SELECT site, snapshot, server,
       CASE WHEN count(resource) = 0 THEN 'NO_DATA' WHEN bool_or(offends) THEN 'ALERT' ELSE 'OK' END AS status,
       count(resource) AS n_states, count(*) FILTER (offends) AS n_offenders,
       string_agg(DISTINCT resource, ', ' ORDER BY resource) FILTER (offends) AS offenders
FROM bundle_catalog LEFT JOIN states USING (path) WHERE kind = 'crs' GROUP BY site, snapshot, server
