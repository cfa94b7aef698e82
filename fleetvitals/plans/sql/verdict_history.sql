WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY site, check_name, entity ORDER BY snapshot)
            - row_number() OVER (PARTITION BY site, check_name, entity, status ORDER BY snapshot) AS run
    FROM all_verdicts
)
SELECT site, check_name, entity, min(snapshot) AS valid_from,
       lead(min(snapshot)) OVER (PARTITION BY site, check_name, entity ORDER BY min(snapshot)) AS valid_to,
       status, count(*) AS n_snapshots, max(n_offenders) AS max_offenders
FROM runs GROUP BY site, check_name, entity, status, run
