WITH pairs AS (
    SELECT site, snapshot, server, instance_name, row_no, col, cells[col + 1] AS figure,
           regexp_replace(regexp_replace(cells[col], ' +', ' ', 'g'), ':$', '') AS metric
    FROM (SELECT *, unnest(range(1, len(cells) + 1, 2)) AS col
          FROM awr_table_scan JOIN pick_artifact USING (path) WHERE section = 'efficiency')
), figures AS (
    SELECT site, snapshot, server, instance_name, metric,
           CASE WHEN regexp_full_match(figure, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(figure AS DOUBLE) END AS pct
    FROM pairs WHERE metric <> ''
    QUALIFY row_number() OVER (PARTITION BY site, snapshot, server, instance_name, metric ORDER BY row_no, col) = 1
)
SELECT f.*, p.pct AS prev_pct, f.pct - p.pct AS change
FROM figures f ASOF LEFT JOIN (SELECT * FROM figures WHERE pct IS NOT NULL) p
  ON f.site = p.site AND f.server = p.server AND f.instance_name = p.instance_name AND f.metric = p.metric
 AND f.snapshot > p.snapshot
