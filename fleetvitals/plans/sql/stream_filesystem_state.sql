SELECT site, server, mounted_on, max(snapshot) AS last_snapshot,
       first(filesystem ORDER BY snapshot DESC, row_no DESC) AS filesystem,
       first(use_pct ORDER BY snapshot DESC, row_no DESC) AS use_pct, max(use_pct) AS peak_use_pct,
       count(DISTINCT snapshot) FILTER (use_pct > 70) AS snapshots_over
FROM fs_usage_scan GROUP BY site, server, mounted_on
