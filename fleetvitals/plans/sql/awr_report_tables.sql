WITH runs AS (
    SELECT *, row_no - row_number() OVER (PARTITION BY path ORDER BY row_no) AS run
    FROM awr_table_scan JOIN pick_artifact USING (path) WHERE list_max(cells) <> ''
), filled AS (
    SELECT path, run, list(DISTINCT col ORDER BY col) AS cols
    FROM (SELECT path, run, generate_subscripts(cells, 1) AS col, unnest(cells) AS cell FROM runs)
    WHERE cell <> '' GROUP BY ALL
)
SELECT site, snapshot, server, instance_name,
       (dense_rank() OVER (PARTITION BY path ORDER BY run))::INT AS table_no,
       (row_number() OVER (PARTITION BY path, run ORDER BY runs.row_no))::INT AS row_no,
       list_select(cells, cols) AS cells
FROM runs JOIN filled USING (path, run)
