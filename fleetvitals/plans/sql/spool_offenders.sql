WITH judged AS (
    SELECT *, coalesce(CASE kind WHEN 'data_guard' THEN cells[2] ELSE cells[1] END, '') AS label,
           CASE kind WHEN 'backup' THEN cells[-4] IS DISTINCT FROM 'COMPLETED'
                     WHEN 'data_guard' THEN (nums[3] = nums[4]) IS NOT TRUE
                     ELSE nums[-1] > 80 END AS offends
    FROM spool_records
)
SELECT site, snapshot, db_name, kind, count(*) FILTER (offends) AS n,
       string_agg(label, ', ' ORDER BY path, row_no) FILTER (offends) AS offenders
FROM judged GROUP BY ALL
