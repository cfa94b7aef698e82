WITH scored AS (
    SELECT path, kind, row_no, col_no, num AS reading FROM spool_table_scan WHERE kind = 'tablespace'
    QUALIFY col_no = max(col_no) OVER (PARTITION BY path)
    UNION ALL
    SELECT path, 'log_switch', line_no, hour + 3, switches FROM log_switch_csv_scan
), extremes AS (
    SELECT path, min(reading) AS low, max(reading) AS high FROM scored GROUP BY path
)
SELECT scored.*,
       CASE WHEN reading IS NULL THEN NULL WHEN high = low THEN 0 ELSE (reading - low) / (high - low) END AS heat
FROM scored JOIN extremes USING (path)
