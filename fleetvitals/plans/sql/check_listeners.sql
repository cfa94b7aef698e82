WITH registrations AS (
    SELECT path, regexp_extract(found, '"(.*)"', 1) AS name,
           NOT regexp_matches(found, '(?i) (READY|UNKNOWN)$') AS offends
    FROM (SELECT path, unnest(regexp_extract_all(text, '(?i)\binstance "[^"\r\n]*"(:|, status) \w+')) AS found
          FROM file_texts WHERE kind = 'listener')
), signs AS (
    SELECT *, true AS is_instance FROM registrations
    UNION ALL
    SELECT path, unnest(regexp_extract_all(text, '\bTNS-[0-9]+')), true, false FROM file_texts WHERE kind = 'listener'
)
SELECT site, snapshot, server,
       CASE WHEN count(name) = 0 THEN 'NO_DATA' WHEN bool_or(offends) THEN 'ALERT' ELSE 'OK' END AS status,
       count(*) FILTER (is_instance) AS n_registrations, count(*) FILTER (offends) AS n_offenders,
       string_agg(DISTINCT name, ', ' ORDER BY name) FILTER (offends) AS offenders
FROM bundle_catalog LEFT JOIN signs USING (path) WHERE kind = 'listener' GROUP BY site, snapshot, server
