SELECT site, instance_name, ts_text, message, ts, max(n) AS occurrences, min(snapshot) AS first_snapshot,
       max(snapshot) AS last_snapshot, count(*) AS n_snapshots
FROM (SELECT site, snapshot, instance_name, ts_text, message, ts, count(*) AS n
      FROM timed_blocks WHERE is_notable GROUP BY ALL)
GROUP BY ALL
