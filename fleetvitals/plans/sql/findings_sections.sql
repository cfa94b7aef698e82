WITH marker(pattern) AS (
    SELECT '(?i)[><space>]*(?:\*\*)?(TIP|NOTE|IMPORTANT|WARNING|CAUTION):[<space>]*([a-z0-9_\\]+)(?:\*\*)?[><space>]*'
), split AS (
    SELECT path, site, snapshot, regexp_extract_all(text, pattern, 1) AS kinds,
           regexp_extract_all(text, pattern, 2) AS names, regexp_split_to_array(text, pattern) AS bodies
    FROM file_texts, marker WHERE kind IN ('findings', 'findings_template')
), latest AS (
    SELECT path, site, snapshot, replace(lower(names[i]), '\', '') AS section_key, lower(kinds[i]) AS finding_type,
           regexp_replace(regexp_replace(bodies[i + 1], '(?m)^[> ]+', '', 'g'), '^[<space>]+|[<space>]+$', '',
           'g') AS body
    FROM (SELECT *, generate_subscripts(names, 1) AS i FROM split)
    QUALIFY row_number() OVER (PARTITION BY path, section_key ORDER BY i DESC) = 1
), cleaned AS (
    SELECT *, regexp_replace(
        CASE WHEN starts_with(body, '**') AND ends_with(body, '**')
             THEN regexp_replace(body[3:-3], '^[<space>]+|[<space>]+$', '', 'g') ELSE body END,
        '^[-*_]{3,}[<space>]*', '') AS plain
    FROM latest
)
SELECT path, section_key, finding_type,
       CASE WHEN contains(plain, '![](media/')
            THEN regexp_replace(replace(plain, '![](media/', '![](' || site || '/' || snapshot || '/media/'),
                                '\.(png|jpg|jpeg)\)', '\0{fig-align="center" width=85%}', 'gi')
            ELSE plain END AS content
FROM cleaned
