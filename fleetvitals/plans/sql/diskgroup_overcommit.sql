WITH pools AS (
    SELECT site, snapshot, name, min(usable_file) AS usable_mb
    FROM asm_diskgroup_usage WHERE name IS NOT NULL GROUP BY ALL
), demands AS (
    SELECT p.site, p.snapshot, name, usable_mb, count(file_id) AS n_files, count(DISTINCT db_name) AS n_databases,
           coalesce(sum(maxbytes::HUGEINT - bytes) FILTER (autoextensible = 'YES' AND maxbytes > bytes), 0) / 1048576
               AS growth_mb
    FROM pools p LEFT JOIN data_files f
      ON f.site = p.site AND f.snapshot = p.snapshot AND starts_with(file_name, '+' || name || '/')
    GROUP BY ALL
)
SELECT *, CASE WHEN usable_mb IS NOT NULL THEN greatest(growth_mb - greatest(usable_mb, 0), 0) END AS shortfall_mb
FROM demands
