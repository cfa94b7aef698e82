WITH RECURSIVE worded AS (
    SELECT template, n_events, row_number() OVER (ORDER BY template) AS id,
           regexp_extract_all(template, '[^ \t\n]+') AS words
    FROM alert_templates
), masked AS (
    SELECT id, i, md5((words[:i - 1] || words[i + 1:])::VARCHAR) AS rest
    FROM (SELECT id, words, generate_subscripts(words, 1) AS i FROM worded WHERE len(words) >= 4)
), links AS (
    SELECT DISTINCT a.id, b.id AS other FROM masked a JOIN masked b USING (i, rest)
), reached(id, origin) AS (
    SELECT id, id FROM worded WHERE id NOT IN (SELECT id FROM links WHERE other < id)
    UNION
    SELECT other, origin FROM reached JOIN links USING (id)
)
SELECT template, min(template) OVER kin AS family, count(*) OVER kin AS family_size,
       (sum(n_events) OVER kin)::BIGINT AS family_events
FROM worded JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id)
WINDOW kin AS (PARTITION BY origin)
